"""Split CSV files too large for one task into records in parallel, allowing line breaks in quoted fields.

The grammar matches :mod:`homeworth.functions.csv_text`, so the records do not depend on file size. A line can start
inside or outside a quoted field. The final quote state is computed for both initial states, first per line and then
per file block. A prefix scan over the blocks then resolves the actual initial state of each block.
"""

import re

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from homeworth.functions.csv_text import parse_header, has_unclosed_quote
from homeworth.operators.joins import lookup_join
from homeworth.runtime.scratch import checkpoint_dataframe, materialise

_BLOCK_KEY = ("path", "block")
_RECORD_KEY = ("path", "record_number")

# Only a line with an odd-length run of quotes can close a quoted field opened on an earlier line.
_ODD_QUOTE_RUN_PATTERN = r'(?<!")(?:"")*+"(?!")'


def split_large_files(files_df: DataFrame) -> DataFrame:
    """Return the records of each file in ``path``, with the other ``files_df`` columns and the header ``names``."""
    # Collecting is safe: Spark holds every scan's file listing in memory anyway, and only a few files are large.
    escaped_paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
        for (path,) in files_df.select("path").collect()
    ]
    lines_df = materialise(
        _assign_record_numbers(
            _lines(files_df.sparkSession.read.text(escaped_paths, lineSep="\n"))
        )
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "position", "line")))[
        "line"
    ]
    multiline_records_df = (
        lines_df.where("NOT is_whole")
        .groupBy(*_RECORD_KEY)
        .agg(F.array_join(sorted_lines, ""))
    )
    records_df = (
        lines_df.where("is_whole")
        .select(*_RECORD_KEY, "line")
        .union(checkpoint_dataframe(multiline_records_df))
        .select(
            *_RECORD_KEY,
            F.regexp_replace("line", r"(?:\r\n|\r|\n)\z", "").alias("record")
        )
    )
    headers_df = records_df.where("record_number = 0").select(
        "path", parse_header(F.col("record")).alias("names")
    )
    return lookup_join(
        records_df,
        checkpoint_dataframe(files_df.join(headers_df, "path")),
        ["path"],
        "inner",
    ).drop("path")


def _lines(text_df: DataFrame) -> DataFrame:
    """Return one row per line, including its line terminator.

    ``ends_inside`` holds whether the line ends inside a quoted field when it starts outside one (index 0) and when it
    starts inside one (index 1).
    """
    line = F.col("line")
    return text_df.selectExpr(
        "url_decode(replace(_metadata.file_path, '+', '%2B')) AS path",
        "_metadata.file_block_start AS block",
        r"explode(split(concat(make_valid_utf8(value), '\n'), '(?<=\r)(?!\n)')) AS line",
    ).withColumns(
        {
            "position": F.monotonically_increasing_id(),
            "ends_inside": F.array(
                has_unclosed_quote(line), has_unclosed_quote(F.concat(F.lit('"'), line))
            ),
            "may_close": line.rlike(_ODD_QUOTE_RUN_PATTERN),
            "has_text": ~line.isin("\n", "\r", "\r\n"),
        }
    )


def _add_initial_quote_state(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``begins_inside``, which holds whether each row starts inside a quoted field.

    Index 0 assumes that the first row in ``window`` starts outside a quoted field, and index 1 that it starts inside.
    Each row preserves, toggles or resets the state, so only the last reset and the toggles since then matter.
    """
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    ends_inside = F.col("ends_inside")
    is_toggled = F.col("swapped")
    last_reset_state = F.last(
        F.when(ends_inside[0] == ends_inside[1], ends_inside[0] != is_toggled),
        ignorenulls=True,
    ).over(preceding_window)
    return (
        df.withColumn(
            "swapped",
            F.count_if(ends_inside[0] & ~ends_inside[1]).over(preceding_window) % 2
            == 1,
        )
        .withColumn(
            "begins_inside",
            F.array(
                *[
                    F.coalesce(last_reset_state, F.lit(initial_state)) != is_toggled
                    for initial_state in (False, True)
                ]
            ),
        )
        .drop("swapped")
    )


def _assign_record_numbers(lines_df: DataFrame) -> DataFrame:
    """Return the lines that belong to a record, with ``record_number`` and ``is_whole`` (a single-line record).

    An unclosed quote is treated as literal text, so a line continues a record only if it starts inside a quoted field
    that it or a later line may close. Each block therefore depends on the others only through ``situation``, which
    encodes two flags: whether the block starts inside a quoted field, and whether a later block may close one.
    """
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("position")
    file_window = Window.partitionBy("path").orderBy("block")
    begins_inside = F.col("begins_inside")
    ends_inside = F.col("ends_inside")
    closes_in_block = F.col("position") <= F.max(
        F.when(F.col("may_close"), F.col("position")).otherwise(-1)
    ).over(Window.partitionBy(*_BLOCK_KEY))
    continues_record = F.array(
        begins_inside[0] & closes_in_block,
        begins_inside[1] & closes_in_block,
        begins_inside[0],
        begins_inside[1],
    )
    lines_df = _add_initial_quote_state(lines_df, block_window).withColumn(
        "continues", continues_record
    )

    blocks_df = lines_df.groupBy(*_BLOCK_KEY).agg(
        F.max_by(
            F.transform(
                begins_inside, lambda in_quotes: ends_inside[in_quotes.cast("int")]
            ),
            "position",
        ).alias("ends_inside"),
        F.bool_or("may_close").alias("may_close"),
        F.array(
            *[
                F.count_if(F.col("has_text") & ~F.col("continues")[state])
                for state in range(4)
            ]
        ).alias("starts"),
    )
    last_closing_block = F.max(
        F.when(F.col("may_close"), F.col("block")).otherwise(-1)
    ).over(Window.partitionBy("path"))
    record_offset = F.sum(F.col("starts")[F.col("situation")]).over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    block_states_df = (
        _add_initial_quote_state(blocks_df, file_window)
        .withColumn(
            "situation",
            begins_inside[0].cast("int")
            + 2 * (F.col("block") < last_closing_block).cast("int"),
        )
        .select(
            *_BLOCK_KEY,
            "situation",
            F.zeroifnull(record_offset).alias("records_before")
        )
    )
    starts_record = ~F.col("continues")[F.col("situation")]
    return (
        lines_df.join(block_states_df, list(_BLOCK_KEY))
        .where(F.col("has_text") | ~starts_record)
        .withColumn(
            "record_number",
            F.col("records_before") + F.count_if(starts_record).over(block_window) - 1,
        )
        .select(
            *_RECORD_KEY,
            "block",
            "position",
            "line",
            (starts_record & ~ends_inside[0]).alias("is_whole")
        )
    )
