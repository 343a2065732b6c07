"""Parse delimited files into records in parallel, with support for line breaks in quoted fields.

A task that starts in the middle of a file cannot know whether it starts inside quotes, so it evaluates both cases.

1. The files are read once, as lines, using Spark's normal input splits. Each line is materialised with its fields and,
   for both initial quote states, its offset from the start of its record and whether it ends that record.
2. A split's last line therefore gives the transition from the split's initial quote state to its final one. A prefix
   scan over these transitions, one row per split, resolves each split's initial state, first line number and any
   record continued from the previous split.
3. Single-line records are used directly. Only the lines of the remaining records are shuffled for reassembly.

A quote opens a quoted field only at the field's start and is escaped by doubling. Records end in LF, CRLF or CR. Files
are normally split across tasks at LF, so CR and LF are swapped while a CR-only file is being parsed.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import pairwise
from typing import NamedTuple, NoReturn
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    arrow_udf,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    dense_rank,
    exists,
    is_valid_utf8,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    octet_length,
    posexplode,
    repeat,
    rtrim,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from tieout.functions.delimited import (
    ends_inside_quotes,
    has_stray_quote,
    is_blank,
    split_fields,
    split_records,
)
from tieout.sources.files import RECURSIVE_READ_OPTIONS, list_input_files, literal_path
from tieout.sources.line_ends import group_files_by_line_ending
from tieout.sources.scratch import write_scratch_table_with_metrics

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_RECORD_LINES = 100_000

# Each split takes under 100 bytes to broadcast. With 128 MB splits, this limit covers 128 TB of input.
MAX_BROADCAST_SPLITS = 1_000_000

_QUOTE_STATE_TYPE = "struct<lines_back: long, ends_inside: boolean>"
_LINE_STATE_SCHEMA = f"line long, is_landmark boolean, if_outside {_QUOTE_STATE_TYPE}, if_inside {_QUOTE_STATE_TYPE}"


class Records(NamedTuple):
    """Parsed header and body records, with a lookup from ``file_no`` to ``file_path``.

    Each record has its ``fields`` (still quoted), their count ``n_fields``, and a file order sort key ``place``: the
    ``file_no`` (ranked by path), its starting ``file_block_start`` and ``line_no``, and its index ``part`` in that line.
    """

    headers: DataFrame
    body: DataFrame
    files: DataFrame


class _QuoteState:
    """Tracks the quote state through one split, given an assumed initial state of inside or outside quotes."""

    def __init__(self, starts_inside: bool):
        self._inside = starts_inside
        self._record_line = -1

    def follow(
        self,
        line_numbers: np.ndarray,
        from_outside: np.ndarray,
        from_inside: np.ndarray,
    ) -> pa.Array:
        """Whether each further line ends inside quotes, and how far back its record began: null if before the split.

        A line keeps the state, flips it, or settles it whatever it was. Only flips since the last settling line count.
        """
        parity = np.logical_xor.accumulate(from_outside & ~from_inside)
        is_reset = from_outside == from_inside
        ends_inside = (
            np.append(self._inside, (from_outside ^ parity)[is_reset])[
                np.cumsum(is_reset)
            ]
            ^ parity
        )
        is_continuation = np.append(self._inside, ends_inside[:-1])
        record_starts = np.maximum.accumulate(
            np.where(is_continuation, self._record_line, line_numbers)
        )
        self._inside, self._record_line = ends_inside[-1], record_starts[-1]
        lines_back = pa.array(line_numbers - record_starts, mask=record_starts < 0)
        return pa.StructArray.from_arrays(
            [lines_back, ends_inside], ["lines_back", "ends_inside"]
        )


def _compute_line_states(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    """Number each split's lines and track the quote state from both possible initial states.

    Only the split id and three flags per line are passed to this UDF. Within each batch, a split's first non-blank
    line and last line are flagged ``is_landmark``, so the split can be summarised from those rows alone.
    """
    current_split = None
    for batch in batches:
        split_ids, blank_mask, from_outside, from_inside = (
            column.to_numpy(zero_copy_only=False) for column in batch
        )
        line_states = []
        for start, end in pairwise(
            [0, *np.flatnonzero(split_ids[1:] != split_ids[:-1]) + 1, len(split_ids)]
        ):
            if split_ids[start] != current_split:
                current_split, lines_read, trackers = (
                    split_ids[start],
                    0,
                    (_QuoteState(False), _QuoteState(True)),
                )
            line_numbers, is_boundary = lines_read + np.arange(end - start), np.zeros(
                end - start, bool
            )
            lines_read += end - start
            is_boundary[[blank_mask[start:end].argmin(), -1]] = True
            quote_states = (
                tracker.follow(
                    line_numbers, from_outside[start:end], from_inside[start:end]
                )
                for tracker in trackers
            )
            names = ["line", "is_landmark", "if_outside", "if_inside"]
            line_states.append(
                pa.StructArray.from_arrays(
                    [line_numbers, is_boundary, *quote_states], names
                )
            )
        yield pa.concat_arrays(line_states)


def _swap_cr_lf(text: Column) -> Column:
    return translate(text, "\r\n", "\n\r")


def _annotate_lines(df: DataFrame, separator: str, is_cr_delimited: bool) -> DataFrame:
    """Annotate each line for both initial quote states. ``fields`` and ``line_end`` preserve its exact text."""
    text = col("value")
    split_columns = ["_metadata.file_path", "_metadata.file_block_start"]
    lines_df = df.select(
        (_swap_cr_lf(text) if is_cr_delimited else text).alias("value"),
        *split_columns,
        xxhash64(*split_columns).alias("split"),
        is_valid_utf8(text).alias("is_utf8"),
    ).withColumn("is_blank", is_blank(text, separator))
    state = arrow_udf(_compute_line_states, _LINE_STATE_SCHEMA).asNondeterministic()(
        "split",
        "is_blank",
        *(
            ends_inside_quotes(text, separator, starts_inside)
            for starts_inside in (False, True)
        ),
    )
    content = rtrim(text, lit("\r"))
    return lines_df.withColumn("state", state).select(
        *lines_df.drop("value").columns,
        "state.*",
        split_fields(content, lit(separator)).alias("fields"),
        repeat(lit("\r"), octet_length(text) - octet_length(content)).alias("line_end"),
        content.contains("\r").alias("has_inner_end"),
        lit(is_cr_delimited).alias("at_cr"),
    )


def _materialize_lines(scans: Mapping[str, DataFrame], separator: str) -> DataFrame:
    """Annotate and materialise the lines of ``scans``, which is keyed by line ending. Rejects invalid UTF-8."""
    annotated_df = reduce(
        DataFrame.union,
        (
            _annotate_lines(df, separator, ending == "\r")
            for ending, df in scans.items()
        ),
    )
    lines_df, metrics = write_scratch_table_with_metrics(
        annotated_df.withColumn("n_fields", array_size("fields")),
        undecodable=F.min(when(~col("is_utf8"), col("file_path"))),
    )
    if metrics["undecodable"]:
        raise ValueError(f"{unquote(metrics['undecodable'])} is not UTF-8 text")
    return lines_df


def _resolve_quote_state() -> Column:
    return when(col("starts_inside"), col("if_inside")).otherwise(col("if_outside"))


def _resolve_split_states(lines_df: DataFrame) -> DataFrame:
    """Return one row per split, with its state resolved from the preceding splits.

    This is the same prefix scan as ``_QuoteState.follow``, applied to splits instead of lines.
    """
    grouped = lines_df.filter("is_landmark").groupBy(
        "split", "file_path", "file_block_start"
    )
    splits_df = grouped.agg(
        max_by(struct("line", "if_outside", "if_inside"), "line").alias("last"),
        F.min(when(~col("is_blank"), col("line"))).alias("first_text"),
    ).select("*", "last.*")

    file_window = Window.partitionBy("file_path")
    running_window = file_window.orderBy("file_block_start")
    from_outside = col("if_outside.ends_inside")
    from_inside = col("if_inside.ends_inside")
    reset_state = last(
        when(from_outside == from_inside, from_outside != col("flipped")), True
    ).over(running_window)
    record_start = (
        col("first_line") + col("line") - _resolve_quote_state()["lines_back"]
    )
    return (
        splits_df.withColumn("file_no", dense_rank().over(Window.orderBy("file_path")))
        .withColumn(
            "first_line", F.sum(col("line") + 1).over(running_window) - col("line")
        )
        .withColumn(
            "header_line",
            F.min(col("first_line") + col("first_text")).over(running_window),
        )
        .withColumn(
            "flipped",
            count_if(from_outside & ~from_inside).over(running_window) % 2 == 1,
        )
        .withColumn("ends_inside", coalesce(reset_state, lit(False)) != col("flipped"))
        .withColumn(
            "starts_inside", lag("ends_inside", default=False).over(running_window)
        )
        .withColumn("last_record_line", F.max(record_start).over(running_window))
        .withColumn("open_record_line", lag("last_record_line").over(running_window))
        .withColumn("ends_file", lead("split").over(running_window).isNull())
        .drop("last", "line", "if_outside", "if_inside", "first_text", "flipped")
    )


def _with_line_positions(lines_df: DataFrame, splits_df: DataFrame) -> DataFrame:
    """Add the file line number (``line_no``), record start (``record_line``) and end-of-record flag (``closes``)."""
    states_df = splits_df.select(
        "split",
        "file_no",
        "first_line",
        "header_line",
        "starts_inside",
        "open_record_line",
    )
    line_no = col("first_line") + col("line")
    return lines_df.join(states_df, "split").withColumns(
        {
            "line_no": line_no,
            "record_line": coalesce(
                line_no - _resolve_quote_state()["lines_back"], "open_record_line"
            ),
            "closes": ~_resolve_quote_state()["ends_inside"],
        }
    )


def _assemble_records(
    lines_df: DataFrame, separator: str, max_record_lines: int
) -> DataFrame:
    """Assemble lines into records. Records over ``max_record_lines`` are truncated and have ``closes`` set to false."""
    text = concat(array_join("fields", separator), "line_end")
    sorted_lines = sort_array(collect_list(struct("line_no", text.alias("text"))))
    bounded_df = lines_df.filter(col("line_no") - col("record_line") < max_record_lines)
    assembled_df = bounded_df.groupBy(
        "file_no", "record_line", "header_line", "at_cr"
    ).agg(
        F.min("file_block_start").alias("file_block_start"),
        bool_or("closes").alias("closes"),
        array_join(sorted_lines["text"], "\n").alias("text"),
    )
    exploded_df = assembled_df.select(
        "*", posexplode(split_records(col("text"), separator)).alias("part", "record")
    )
    parsed_df = exploded_df.withColumn(
        "fields", split_fields(col("record"), lit(separator))
    ).drop("text", "record")
    return parsed_df.withColumns(
        {"n_fields": array_size("fields"), "is_landmark": lit(True)}
    )


def _first_record(condition: Column, line_column: str = "record_line") -> Column:
    return F.min(when(condition, struct("file_no", col(line_column).alias("line_no"))))


def _raise_record_error(files_df: DataFrame, record: Row, reason: str) -> NoReturn:
    path = files_df.filter(col("file_no") == record.file_no).first().file_path
    raise ValueError(
        f"{unquote(path)} {reason}, in the record that begins on line {record.line_no}"
    )


def _raise_missing_header(
    input_files: Sequence[str], files_with_header_df: DataFrame
) -> NoReturn:
    """Raise ``ValueError`` naming the first file without a header.

    Empty files produce no lines, so they appear only in ``input_files``. At most one path per file is collected.
    """
    paths_with_header = {
        urlsplit(uri).path
        for (uri,) in files_with_header_df.select("file_path").collect()
    }
    first, *others = (
        unquote(uri)
        for uri in input_files
        if urlsplit(uri).path not in paths_with_header
    )
    raise ValueError(
        f"there is not even a header in {first}"
        + (f" and {len(others)} more like it" if others else "")
    )


def read_records(
    spark: SparkSession,
    path: str,
    separator: str,
    max_record_lines: int = MAX_RECORD_LINES,
    max_broadcast: int = MAX_BROADCAST_SPLITS,
) -> Records:
    """Read a file or directory tree, skipping blank lines and treating each file's first record as its header.

    A stray opening quote would absorb the following records, which would then be reported as missing. To prevent this,
    ``ValueError`` is raised with the file and line if a file ends inside quotes, a multiline field has text after its
    closing quote, or a record exceeds ``max_record_lines`` lines. Non-UTF-8 files are also rejected, as are empty or
    blank files, which are typical of a failed transfer.
    """

    def read_lines(paths: str | list[str], line_ending: str) -> DataFrame:
        return spark.read.options(**RECURSIVE_READ_OPTIONS).text(
            paths, lineSep=line_ending
        )

    scans = {"\n": read_lines(path, "\n")}
    input_files = list_input_files(scans["\n"])
    if "\r" in (files_by_ending := group_files_by_line_ending(spark, input_files)):
        scans = {
            ending: read_lines(list(map(literal_path, uris)), ending)
            for ending, uris in files_by_ending.items()
        }
    lines_df = _materialize_lines(scans, separator)
    ends_file_with_header = col("ends_file") & isnotnull("header_line")
    splits_df, metrics = write_scratch_table_with_metrics(
        _resolve_split_states(lines_df),
        splits=count("*"),
        headed_files=count_if(ends_file_with_header),
        unclosed=_first_record(
            col("ends_file") & col("ends_inside"), "last_record_line"
        ),
    )
    files_df = splits_df.filter("ends_file").select("file_no", "file_path")
    if metrics["headed_files"] < len(input_files):
        _raise_missing_header(input_files, splits_df.filter(ends_file_with_header))
    if metrics["unclosed"]:
        _raise_record_error(files_df, metrics["unclosed"], "ends inside quotes")

    numbered_df = _with_line_positions(
        lines_df,
        broadcast(splits_df) if metrics["splits"] <= max_broadcast else splits_df,
    )
    is_single_record = (
        (col("line_no") == col("record_line")) & col("closes") & ~col("has_inner_end")
    )
    assembled_df, metrics = write_scratch_table_with_metrics(
        _assemble_records(
            numbered_df.filter(~is_single_record), separator, max_record_lines
        ),
        too_long=_first_record(~col("closes")),
        stray=_first_record(exists("fields", has_stray_quote)),
    )
    if metrics["too_long"]:
        _raise_record_error(
            files_df,
            metrics["too_long"],
            f"has a line break inside quotes beyond the {max_record_lines - 1} allowed",
        )
    if metrics["stray"]:
        _raise_record_error(
            files_df, metrics["stray"], "has a stray quote that joins several lines"
        )

    if "\r" in scans:
        restored_fields = when(
            col("at_cr"), transform("fields", _swap_cr_lf)
        ).otherwise(col("fields"))
        assembled_df = assembled_df.withColumn("fields", restored_fields)
    single_line_df = numbered_df.filter(is_single_record & ~col("is_blank")).withColumn(
        "part", lit(0)
    )
    records_df = single_line_df.select(*assembled_df.columns).unionByName(assembled_df)
    is_header = (col("record_line") == col("header_line")) & (col("part") == 0)
    sort_key = struct(
        "file_no", "file_block_start", col("record_line").alias("line_no"), "part"
    ).alias("place")
    headers_df, body_df = (
        records_df.filter(condition).select("file_no", sort_key, "fields", "n_fields")
        for condition in (col("is_landmark") & is_header, ~is_header)
    )
    return Records(headers_df, body_df, files_df)
