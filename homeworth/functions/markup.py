"""HTML tokenisation. The regex patterns behave the same in Python and Spark."""

import html
import re
from html.entities import html5

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from homeworth.runtime.tasks import register_module_by_value

register_module_by_value(__name__)

_SPACE = r" \t\n\r\f"
_VALUE = rf"""(?:"[^"]*+"|'[^']*+'|[^{_SPACE}>]*+)"""
_EQUALS = rf"[{_SPACE}]*+=[{_SPACE}]*+"
_NAME = rf"[^{_SPACE}/>=]++"
_NAME_BOUNDARY = rf"(?=[{_SPACE}/>=])"
_ATTRIBUTES = rf"""(?:[^>=]++|=[{_SPACE}]*+(?:"[^"]*+"|'[^']*+')?+)*+"""

# Non-text tokens. Each pattern also matches an unterminated token at the end of a truncated page.
_COMMENT = r"<!--(?:-?>|.*?(?:--!?>|(?!.)))"
_SCRIPT_OR_STYLE = "|".join(
    rf"<(?i:{name}){_NAME_BOUNDARY}.*?(?:</(?i:{name})[^>]*+>?|(?!.))"
    for name in ("script", "style")
)
_TAG = rf"</?[A-Za-z]{_ATTRIBUTES}>?"
_DECLARATION = r"<[!?/][^>]*+>?"
_MARKUP = f"{_SCRIPT_OR_STYLE}|{_TAG}|{_COMMENT}|{_DECLARATION}"

_MARKUP_SPLITTER = re.compile(f"({_MARKUP})", re.DOTALL)
_TAG_NAME = re.compile(f"</?((?=[A-Za-z]){_NAME}|)")
_ATTRIBUTE = re.compile(f"({_NAME})(?:{_EQUALS}({_VALUE}))?")
_ENTITY = re.compile(r"&(#[0-9]+;?|#[xX][0-9A-Fa-f]+;?|[0-9A-Za-z]+[;=]?)")


def split_markup(page: str) -> list[str]:
    """Split a page into alternating tokens: text (possibly empty) at even indices, tags or comments at odd indices."""
    return _MARKUP_SPLITTER.split(page)


def parse_tag_name(markup: str) -> str:
    """Return the lowercase name of a start or end tag, or ``''`` for a comment or declaration."""
    return _TAG_NAME.match(markup)[1].lower()


def parse_start_tag(tag: str) -> tuple[dict[str, str], bool]:
    """Return a start tag's attributes and whether it is self-closing. Duplicate attributes keep the first value."""
    _, *pairs = _ATTRIBUTE.findall(tag, 1)
    attributes = {
        key.lower(): decode_attribute(value) for key, value in reversed(pairs)
    }
    value_ends_with_slash = bool(pairs) and pairs[-1][1].endswith("/")
    return attributes, tag.endswith("/>") and not value_ends_with_slash


def decode_text(text: str) -> str:
    try:
        return html.unescape(text) if "&" in text else text
    except ValueError:
        # A numeric entity with thousands of digits is not a valid code point.
        return text


def decode_attribute(value: str) -> str:
    """Unquote a value and decode its entities. Unlike in text, the ``&reg`` in ``&region=1`` is not decoded."""

    def decode_entity(entity: re.Match) -> str:
        return (
            decode_text(entity[0])
            if entity[1].startswith("#") or entity[1] in html5
            else entity[0]
        )

    return _ENTITY.sub(
        decode_entity, value[1:-1] if value.startswith(('"', "'")) else value
    )


def extract_link_href(page: Column, rel: str) -> Column:
    """Return the ``href`` of the first ``a`` element that has one and whose ``rel`` equals ``rel``, or ``''``.

    The regex search runs in the JVM; only the extracted link is sent to Python for entity decoding.
    """

    def attribute_pattern(name: str) -> str:
        name_pattern = f"(?i:{name}){_NAME_BOUNDARY}"
        return f"(?:[{_SPACE}/]++|(?!{name_pattern}){_NAME}(?:{_EQUALS}{_VALUE})?+)*+{name_pattern}"

    escaped_rel = re.escape(rel)
    has_rel = f"""(?={attribute_pattern("rel")}{_EQUALS}(?:"{escaped_rel}"|'{escaped_rel}'|{escaped_rel}[{_SPACE}>]))"""
    link_pattern = (
        f"<[aA]{_NAME_BOUNDARY}{has_rel}(?={_ATTRIBUTES}>){attribute_pattern('href')}"
    )
    pattern = f"(?s)^(?:[^<]++|(?!{link_pattern})(?:{_MARKUP}|<))*+{link_pattern}(?:{_EQUALS}({_VALUE}))?"
    return F.arrow_udf(_decode_attributes, "string")(F.regexp_extract(page, pattern, 1))


def _decode_attributes(values: pa.Array) -> pa.Array:
    return pa.array(
        [value and decode_attribute(value) for value in values.to_pylist()], pa.string()
    )
