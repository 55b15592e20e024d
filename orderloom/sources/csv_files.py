"""Read CSV files as numbered lines, resolving columns from each file's own header.

Spark's CSV reader maps columns by position for all files in a folder, and exposes neither line
numbers nor raw text. Column order varies between delivered files, and rejected records must be
traceable, so files are read as text instead. Large files are split across tasks.
"""

import re
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.columns import prevent_inlining
from orderloom.functions.fields import (
    has_unclosed_quote,
    unquote_field,
    parse_csv_line,
    has_unquoted_line_break,
    split_fields,
)
from orderloom.model import Table
from orderloom.scaling.scratch import materialize
from orderloom.scaling.skew import prepare_lookup, broadcast_if_small, join_lookup
from orderloom.sources.quoted_breaks import merge_multiline_records

_LINE_FEED, _RETURN = "\n", "\r"

# Split each file on either LF or CR, never both, to preserve line breaks inside quoted fields.
TEXT_OPTIONS = {"lineSep": _LINE_FEED}
LINE_SCHEMA = "file_name string, line_no bigint, line string"
_LINE_KEY = ["file_name", "line_no"]
_BYTE_ORDER_MARK = "\ufeff"


@dataclass(frozen=True)
class CsvFiles:
    """A set of CSV files, represented as one row per record with its starting line number."""

    lines: DataFrame  # file_name, line_no (1-based), line, unclosed (part of a malformed record)
    headers: DataFrame  # file_name, header

    @classmethod
    def from_lines(cls, lines: DataFrame) -> "CsvFiles":
        """Build from a DataFrame with `LINE_SCHEMA` and one complete record per row."""
        return cls(lines.withColumn("unclosed", F.lit(False)), _extract_headers(lines))

    @classmethod
    def from_blocks(cls, blocks: DataFrame) -> "CsvFiles":
        """Build from the materialized output of `with_read_order(with_block_metadata(...))`.

        Files whose header ends in a bare CR are reread with CR as the line separator. Only their
        names are collected to the driver, a subset of the file listing Spark already holds.
        """
        block_stats = _summarize_blocks(blocks)
        is_cr_delimited = F.col("by_return")
        has_breaks, cr_file_names = block_stats.agg(
            F.bool_or(F.col("has_breaks") & ~is_cr_delimited),
            F.collect_set(F.when(is_cr_delimited, F.col("file_name"))),
        ).first()
        lf_files = cls._numbered(
            blocks, block_stats.where(~is_cr_delimited), _LINE_FEED, has_breaks
        )
        if not cr_file_names:
            return lf_files
        cr_blocks = _materialize_blocks(
            blocks.sparkSession,
            [_to_literal_glob(name) for name in cr_file_names],
            _RETURN,
        )
        cr_files = cls._numbered(
            cr_blocks, _summarize_blocks(cr_blocks), _RETURN, has_breaks=True
        )
        return cls(
            lf_files.lines.unionByName(cr_files.lines),
            lf_files.headers.unionByName(cr_files.headers),
        )

    @classmethod
    def read(cls, spark: SparkSession, paths: str | list[str]) -> "CsvFiles":
        """Read CSV files from `paths`, which may be files, folders or glob patterns."""
        return cls.from_blocks(_materialize_blocks(spark, paths, _LINE_FEED))

    @classmethod
    def _numbered(
        cls, blocks: DataFrame, block_stats: DataFrame, line_sep: str, has_breaks: bool
    ) -> "CsvFiles":
        """Number lines by position in their block plus the line count of the file's prior blocks."""
        numbered = blocks.join(
            broadcast_if_small(block_stats), ["file_name", "block"]
        ).withColumn(
            "line_no", F.col("read_order") - F.col("last_read") + F.col("last_line_no")
        )
        if not has_breaks:
            lines = _strip_crlf_remnants(
                numbered.withColumn("unclosed", F.lit(False)), line_sep
            )
            headers = _extract_headers(lines.where("block = 0"))
            return cls(lines.select(*_LINE_KEY, "line", "unclosed"), headers)
        line_counts = block_stats.groupBy("file_name").agg(
            F.max("last_line_no").alias("last_line_no")
        )
        merged = merge_multiline_records(
            numbered.select(*_LINE_KEY, "line"), line_counts, line_sep
        )
        lines = _strip_crlf_remnants(merged, line_sep)
        return cls(lines, materialize(_extract_headers(lines)))

    def without(self, records: DataFrame) -> "CsvFiles":
        """Return a copy excluding lines that match `records` on `file_name` and `line_no`."""
        excluded_keys = broadcast_if_small(records.select(_LINE_KEY))
        return CsvFiles(
            self.lines.join(excluded_keys, _LINE_KEY, "left_anti"), self.headers
        )

    def records(self, table: Table) -> DataFrame:
        """Parse each non-empty record after the header into the columns of `table`, as strings.

        Empty and missing fields are null, and unknown fields are ignored. `surplus_fields` is the
        record's field count minus the header's. Each line inside an unclosed quote yields a row
        with null fields.
        """
        header_names = parse_csv_line(f"trim(LEADING '{_BYTE_ORDER_MARK}' FROM header)")
        column_positions = self.headers.select(
            "file_name", header_names.alias("names")
        ).select(
            "file_name",
            F.size("names").alias("width"),
            *(
                (F.array_position("names", name).cast("int") - 1).alias(f"{name}_at")
                for name in table.columns
            ),
        )
        data_lines = self.lines.where((F.col("line_no") > 1) & (F.col("line") != ""))
        return (
            join_lookup(
                data_lines, prepare_lookup(column_positions), "file_name", "left"
            )
            .withColumn(
                "fields",
                prevent_inlining(F.when(~F.col("unclosed"), split_fields("line"))),
            )
            .select(
                "file_name",
                "line_no",
                "line",
                *(
                    unquote_field(f"get(fields, {name}_at)").alias(name)
                    for name in table.columns
                ),
                (F.array_size("fields") - F.col("width")).alias("surplus_fields"),
            )
        )


def _extract_headers(lines: DataFrame) -> DataFrame:
    return lines.where("line_no = 1").select("file_name", F.col("line").alias("header"))


def _materialize_blocks(
    spark: SparkSession, paths: str | list[str], line_sep: str
) -> DataFrame:
    return materialize(
        with_read_order(with_block_metadata(spark.read.text(paths, lineSep=line_sep)))
    )


def _to_literal_glob(file_url: str) -> str:
    """Convert a file URL from scan metadata to an escaped glob that matches only that file."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file_url))


def _summarize_blocks(blocks: DataFrame) -> DataFrame:
    """Compute one row of statistics per block, so line numbering shuffles only these rows.

    `has_breaks` flags blocks with a multiline record. `by_return` flags CR-delimited files, whose
    first line continues past an unquoted CR.
    """
    line = F.col("line")
    read_order = F.col("read_order")
    first_cr_line = F.min(F.when(has_unquoted_line_break(line, _RETURN), read_order))
    block_stats = blocks.groupBy("file_name", "block").agg(
        F.count("*").alias("size"),
        F.max(read_order).alias("last_read"),
        F.bool_or(has_unclosed_quote(line)).alias("has_breaks"),
        first_cr_line.eqNullSafe(F.min(read_order)).alias("by_return"),
    )
    file_window = Window.partitionBy("file_name").orderBy("block")
    file_aggs = {"last_line_no": F.sum("size"), "by_return": F.first("by_return")}
    return materialize(
        block_stats.withColumns(
            {name: agg.over(file_window) for name, agg in file_aggs.items()}
        )
    )


def _strip_crlf_remnants(records: DataFrame, line_sep: str) -> DataFrame:
    """Strip the CR or LF left over from splitting CRLF line endings on `line_sep`.

    In CR-delimited files, an unquoted LF would merge two records, so a record containing one is
    flagged as malformed.
    """
    line = F.col("line")
    if line_sep == _LINE_FEED:
        trimmed = F.when(
            line.endswith(_RETURN), F.rtrim(line, F.lit(_RETURN))
        ).otherwise(line)
        return records.withColumn("line", trimmed)
    records = records.withColumn("line", F.trim(line, F.lit(_LINE_FEED)))
    return records.withColumn(
        "unclosed", F.col("unclosed") | has_unquoted_line_break(line, _LINE_FEED)
    )


def with_block_metadata(text_df: DataFrame) -> DataFrame:
    """Return each line of a batch or streaming text scan with its file path and block offset."""
    return text_df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line"),
    )


def with_read_order(blocks: DataFrame) -> DataFrame:
    """Add an increasing `read_order` ID. Materialize the result: IDs depend on scan partitioning."""
    return blocks.withColumn("read_order", F.monotonically_increasing_id())
