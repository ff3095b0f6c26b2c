"""Web addresses by RFC 3986, as built-in expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Each part keeps its delimiter, so an absent part ('') differs from an empty one ('?').
_URL_PATTERN = r"^([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?"
_HOST_PATTERN = r"^[^:/?#]+://(?:[^/?#]*@)?(\[[^\]]*\]|[^:/?#]*)"


def extract_host(url: Column) -> Column:
    """The host in lower case, without user and port."""
    return F.lower(F.regexp_extract(url, _HOST_PATTERN, 1))


def is_on_site(url: Column, site_url: Column) -> Column:
    """Whether ``url`` is on the host of ``site_url`` or on a subdomain of it."""
    return F.concat(F.lit("."), extract_host(url)).endswith(
        F.concat(F.lit("."), extract_host(site_url))
    )


def resolve_url(base: Column, link: Column) -> Column:
    """``link`` made absolute against ``base``, without its fragment. Nothing else is normalised."""
    base_scheme, base_authority, base_path, base_query = _split_url(base)
    scheme, authority, path, query = _split_url(link)
    has_origin = (scheme != "") | (authority != "")
    same_document = ~has_origin & (path == "")
    base_folder = F.when((base_authority != "") & (base_path == ""), "/").otherwise(
        F.regexp_extract(base_path, "(?s)^.*/", 0)
    )
    full_path = F.when(has_origin | path.startswith("/"), path).otherwise(
        F.concat(base_folder, path)
    )
    return F.concat(
        F.when(scheme != "", scheme).otherwise(base_scheme),
        F.when(has_origin, authority).otherwise(base_authority),
        F.when(same_document, base_path).otherwise(_remove_dot_segments(full_path)),
        F.when(same_document & (query == ""), base_query).otherwise(query),
    )


def _split_url(url: Column) -> list[Column]:
    return [F.regexp_extract(url, _URL_PATTERN, group) for group in (1, 2, 3, 4)]


def _remove_dot_segments(path: Column) -> Column:
    def step(done: Column, segment: Column) -> Column:
        parent = F.regexp_replace(done, r"/?[^/]*\z", "")
        return (
            F.when(segment == "/.", done)
            .when(segment == "/..", parent)
            .otherwise(F.concat(done, segment))
        )

    without_leading_dots = F.regexp_replace(path, r"^(?:\.\.?(?:/|\z))++", "")
    ending_in_folder = F.regexp_replace(without_leading_dots, r"/\.\.?\z", "$0/")
    return F.aggregate(F.split(ending_in_folder, "(?=/)"), F.lit(""), step)
