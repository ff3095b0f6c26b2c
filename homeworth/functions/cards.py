"""Extract ad cards from HTML pages. This needs a UDF because built-in functions cannot parse nested tags."""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from homeworth.functions.layouts import Element, Field, Layout
from homeworth.functions.markup import (
    decode_text,
    parse_start_tag,
    split_markup,
    parse_tag_name,
)
from homeworth.runtime.tasks import register_module_by_value
from homeworth.schema import FIELDS

register_module_by_value(__name__)

# HTML elements that have no content, and those whose end tag is optional.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_OPTIONAL_END_TAGS = frozenset(
    "body dd dt head html li option p tbody td tfoot th thead tr".split()
)
# End-tag priority of structural elements, from innermost (lowest) to outermost (highest).
_END_TAG_PRIORITY = {
    "div": 1,
    "td": 2,
    "th": 2,
    "tr": 3,
    "thead": 4,
    "tbody": 4,
    "tfoot": 4,
    "table": 5,
    "body": 6,
    "html": 7,
}

_CARD_TYPE = pa.struct(
    [
        ("layout", pa.string()),
        ("card_number", pa.int32()),
        *((name, pa.string()) for name in (*FIELDS, "damage")),
    ]
)


def page_cards(
    page: Column, layouts: Sequence[Layout], tolerant: bool = False
) -> Column:
    """Return an array with one struct per card: layout, card number, raw field text and the page's parse errors.

    An end tag closes its element and any open descendants. With ``tolerant``, an end tag that would also close
    a higher-priority element is ignored, so a misplaced ``</b>`` cannot end a card.
    """

    def parse_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        parser = _CardParser(layouts, tolerant)
        for pages in batches:
            yield pa.array(
                [parser.cards(text.as_py() or "") for text in pages],
                pa.list_(_CARD_TYPE),
            )

    return F.arrow_udf(parse_batches, from_arrow_type(pa.list_(_CARD_TYPE)))(
        F.make_valid_utf8(page)
    )


@dataclass(frozen=True, eq=False, slots=True)
class _Open:
    """An open element and the field searches active inside it. Cards are identified by open-card stack index.

    ``barriers`` maps each open tag name to the highest end-tag priority among that element's open descendants.
    """

    barriers: Mapping[str, int]
    name: str = ""
    parent: "_Open | None" = None
    is_caption: bool = False
    starts: tuple[Layout, ...] = ()
    open_cards: int = 0
    searches: frozenset[tuple[int, Field, int]] = frozenset()
    takers: frozenset[tuple[int, Field]] = frozenset()

    def lineage(self) -> Iterator["_Open"]:
        """Yield this element and its ancestors, innermost first."""
        element = self
        while element.parent:
            yield element
            element = element.parent


class _CardParser:
    def __init__(self, layouts: Sequence[Layout], tolerant: bool):
        self._layouts = layouts
        self._tolerant = tolerant
        self._page = _Open({})
        self._captions = {layout.caption for layout in layouts if layout.caption}
        self._tests = {layout.card for layout in layouts} | self._captions
        self._tests.update(
            element
            for layout in layouts
            for field in layout.fields
            for element in field.path
        )
        self._tested_names = {selector.tag for selector in self._tests}
        # Cache state transitions: pages from one site repeat a few dozen tags in a few dozen contexts.
        self._step = lru_cache(maxsize=8192)(self._step)
        self._enter = lru_cache(maxsize=2048)(self._enter)

    def cards(self, page: str) -> list[tuple]:
        tokens, step = split_markup(page), self._step
        parsed_cards = []
        open_cards = []
        errors = set()
        caption_starts = {}
        element, caption, text_index = self._page, "", 0
        for i in range(1, len(tokens), 2):
            element, event, closed, error = step(element, tokens[i], caption)
            if event == "end":
                caption = (
                    decode_text("".join(tokens[caption_starts[closed] : i : 2]))
                    if closed.is_caption
                    else ""
                )
            elif event == "start":
                caption = ""
                if element.is_caption:
                    caption_starts[element] = i + 1
                if element.starts:
                    new_cards = [{} for _ in element.starts]
                    open_cards[element.parent.open_cards :] = new_cards
                    parsed_cards.extend(zip(element.starts, new_cards))
            elif event == "empty":
                caption = ""
            if error:
                errors.add(error)
            if event == "ignored":
                # Merge the text on both sides of an ignored end tag.
                tokens[text_index], tokens[i + 1] = (
                    tokens[text_index] + tokens[i + 1],
                    "",
                )
            else:
                text_index = i + 1
            if element.takers and tokens[text_index]:
                for card_index, field in element.takers:
                    open_cards[card_index].setdefault(field.name, text_index)
        if any(
            unclosed.name not in _OPTIONAL_END_TAGS for unclosed in element.lineage()
        ):
            errors.add("unclosed_tags")
        return _to_card_rows(parsed_cards, tokens, ",".join(sorted(errors)))

    def _step(
        self, element: _Open, markup: str, caption: str
    ) -> tuple[_Open, str, _Open | None, str]:
        """Consume ``markup`` and return the innermost open element, event type, closed element and any parse error."""
        name = parse_tag_name(markup)
        if not name or not markup.endswith(">"):
            return element, "comment", None, "cut_inside_tag" if name else ""
        if markup.startswith("</"):
            return self._close(element, name)
        attributes, self_closing = (
            parse_start_tag(markup)
            if name in self._tested_names or markup[-2] == "/"
            else ({}, False)
        )
        if self_closing or name in _VOID_TAGS or name in ("script", "style"):
            return element, "empty", None, ""
        matched = frozenset(
            selector
            for selector in self._tests
            if selector.tag == name and selector.matches(attributes)
        )
        return self._enter(element, name, matched, caption), "start", None, ""

    def _enter(
        self, parent: _Open, name: str, matched: frozenset[Element], caption: str
    ) -> _Open:
        """Build the state of a child element from its ``matched`` selectors and the ``caption`` directly before it."""
        searches = set(parent.searches)
        captures = {
            (card_index, field)
            for card_index, field in parent.takers
            if field.any_depth
        }
        for card_index, field, path_index in parent.searches:
            if field.path[path_index] in matched and (
                path_index > 0 or field.label in caption
            ):
                if path_index + 1 < len(field.path):
                    searches.add((card_index, field, path_index + 1))
                else:
                    captures.add((card_index, field))
        card_layouts = tuple(
            layout for layout in self._layouts if layout.card in matched
        )
        for card_index, layout in enumerate(card_layouts, parent.open_cards):
            searches.update((card_index, field, 0) for field in layout.fields)
        is_caption = bool(matched & self._captions)
        open_cards = parent.open_cards + len(card_layouts)
        priority = _END_TAG_PRIORITY.get(name, 0)
        barriers = {
            tag: max(barrier, priority) for tag, barrier in parent.barriers.items()
        } | {name: 0}
        barriers = parent.barriers if barriers == parent.barriers else barriers
        return _Open(
            barriers,
            name,
            parent,
            is_caption,
            card_layouts,
            open_cards,
            frozenset(searches),
            frozenset(captures),
        )

    def _close(self, element: _Open, name: str) -> tuple[_Open, str, _Open | None, str]:
        """Handle an end tag. Only elements being closed are traversed, so parsing is linear in the number of tags."""
        if name not in element.barriers:
            return element, "ignored", None, "stray_end_tag"
        if self._tolerant and element.barriers[name] > _END_TAG_PRIORITY.get(name, 0):
            return element, "ignored", None, "misnested_tags"
        error = ""
        while element.name != name:
            element, error = element.parent, (
                error if element.name in _OPTIONAL_END_TAGS else "misnested_tags"
            )
        return element.parent, "end", element, error


def _to_card_rows(
    parsed_cards: list[tuple[Layout, dict[str, int]]], tokens: list[str], errors: str
) -> list[tuple]:
    rows, card_counts = [], Counter()
    for layout, positions in parsed_cards:
        card_counts[layout.name] += 1
        texts = [
            decode_text(tokens[positions[name]]) if name in positions else None
            for name in FIELDS
        ]
        rows.append((layout.name, card_counts[layout.name], *texts, errors))
    return rows
