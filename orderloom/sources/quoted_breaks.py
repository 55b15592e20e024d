"""Reassemble CSV records with line breaks in quoted fields, without a sequential scan.

A line starts either inside or outside a quoted field. Evaluating both cases gives its effect on
the quote state: it preserves the state (nearly all lines), toggles it, or resets it to a fixed
value. The state after a line is therefore the last reset value combined with the parity of the
toggles since. This is a running aggregate over a few narrow rows, and only lines that belong to
multiline records are shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.fields import has_unclosed_quote
from orderloom.scaling.scratch import materialize
from orderloom.scaling.skew import prepare_lookup, broadcast_if_small, join_lookup
from orderloom.scaling.windows import (
    OrderedGroups,
    last_non_null,
    next_row,
    previous_row,
    running_sum,
)

# A quote that is still open after this many lines is treated as unclosed.
MAX_RECORD_LINES = 10_000
_LINES_PER_PAGE = 64


def merge_multiline_records(
    lines: DataFrame, line_counts: DataFrame, line_sep: str
) -> DataFrame:
    """Merge `lines` split on `line_sep` into one row per record, numbered by its first line.

    `line_counts` holds the `last_line_no` of each `file_name`. Lines covered by an unclosed quote
    remain separate rows and are flagged as `unclosed`.
    """
    page = F.floor(F.col("line_no") / _LINES_PER_PAGE)
    spans = broadcast_if_small(
        materialize(_find_record_spans_by_page(lines, line_counts))
    )
    paged_lines = lines.withColumn("page", page).join(
        spans, ["file_name", "page"], "left"
    )
    matches = F.filter(
        "spans", lambda span: F.col("line_no").between(span["first"], span["last"])
    )
    lines_with_span = paged_lines.withColumn("span", F.get(matches, 0))

    in_closed_span = F.col("span.closed").eqNullSafe(True)
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"]
    merged = materialize(
        lines_with_span.where(in_closed_span)
        .groupBy("file_name", F.col("span.first").alias("line_no"))
        .agg(
            F.array_join(sorted_lines, line_sep).alias("line"),
            F.lit(False).alias("unclosed"),
        )
    )
    unmerged = lines_with_span.where(~in_closed_span).withColumn(
        "unclosed", F.isnotnull("span")
    )
    return unmerged.select(merged.columns).union(merged)


def _find_record_spans_by_page(lines: DataFrame, line_counts: DataFrame) -> DataFrame:
    """Return the `first` and `last` line numbers of the multiline records overlapping each page."""
    opens_quote = has_unclosed_quote(F.col("line"))
    stays_quoted = has_unclosed_quote(F.concat(F.lit('"'), "line"))
    transitions = materialize(
        lines.where(F.col("line").contains('"'))
        .select(
            "file_name",
            "line_no",
            opens_quote.alias("opens"),
            stays_quoted.alias("stays"),
        )
        .where("opens OR NOT stays")
    )
    is_reset = F.col("opens") == F.col("stays")
    flips = F.col("flips")
    in_quotes = F.col("inside")
    quote_state = F.pmod(F.coalesce("anchor", F.lit(0)) + flips, 2)
    quote_states = materialize(
        OrderedGroups.of(transitions, ["file_name"], ["line_no"])
        .add(flips=running_sum((~is_reset).cast("long")))
        .add(
            anchor=last_non_null(F.when(is_reset, F.col("opens").cast("long") - flips))
        )
        .rows.select("file_name", "line_no", quote_state.alias("inside"))
    )
    span_starts = (
        OrderedGroups.of(quote_states, ["file_name"], ["line_no"])
        .add(before=previous_row("inside"))
        .where(in_quotes != F.coalesce("before.inside", F.lit(0)))
        .add(closing=next_row("line_no"))
        .rows.where(in_quotes == 1)
    )
    first = F.col("line_no")
    last = F.coalesce("closing.line_no", "last_line_no")
    is_closed = F.isnotnull("closing") & (last - first < MAX_RECORD_LINES)
    span = F.struct(first.alias("first"), last.alias("last"), is_closed.alias("closed"))
    pages = F.sequence(
        F.floor(first / _LINES_PER_PAGE), F.floor(last / _LINES_PER_PAGE)
    )
    return (
        join_lookup(
            span_starts, prepare_lookup(line_counts), "file_name", keys=quote_states
        )
        .withColumn("page", F.explode(pages))
        .groupBy("file_name", "page")
        .agg(F.collect_list(span).alias("spans"))
    )
