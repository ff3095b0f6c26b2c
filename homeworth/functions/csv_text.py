"""CSV text by RFC 4180, as built-in expressions.

A cell is quoted only if it starts with a quote. Inside, a doubled quote is a quote and line breaks are text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNCLOSED_QUOTED_TEXT = r'"(?:[^"]++|"")*+'
_QUOTED_TEXT = f'{_UNCLOSED_QUOTED_TEXT}"'
_CELL = rf"(?:{_QUOTED_TEXT})?+[^,\r\n]*+"
_BYTE_ORDER_MARK = "\ufeff"


def records_of(content: Column) -> Column:
    """The records of a file, without its byte order mark and its empty lines."""
    return F.regexp_extract_all(
        content, F.lit(rf"(?!\A{_BYTE_ORDER_MARK})(?=[^\r\n]){_CELL}(?:,{_CELL})*+"), 0
    )


def has_unclosed_quote(line: Column) -> Column:
    """Whether a line that starts a record ends inside a quoted cell."""
    return line.rlike(
        rf'\A(?:(?:{_QUOTED_TEXT}|(?!"))[^,]*+,)*+{_UNCLOSED_QUOTED_TEXT}\z'
    )


def split_cells(record: Column) -> Column:
    """The cells of a record, still with their quotes."""
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"((?:{_QUOTED_TEXT})?+[^,]*+),"), 1
    )


def unquoted(cell: Column) -> Column:
    return F.when(
        cell.startswith('"'), F.regexp_replace(cell, r'\A"|"\z|"(")', "$1")
    ).otherwise(cell)


def parse_header(record: Column) -> Column:
    return F.transform(split_cells(record), unquoted)
