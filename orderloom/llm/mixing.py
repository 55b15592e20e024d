"""Mix overlapping sources to target weights using minimum-cost flow.

A document may belong to several sources. Documents with the same set of sources form a pattern,
and the flow network uses only pattern sizes: origin -> pattern -> source -> quota. Each pass over
a pattern costs more than the previous one, so the minimum-cost flow minimizes repetition.

Each pattern's documents are ordered by a seeded hash, repeated once per pass, and each source is
assigned a contiguous range sized by its flow. Only the range boundaries need to be computed.
Documents are selected by their own hash, which avoids shuffling the text.
"""

from collections import Counter, defaultdict, deque
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.rows import pack_rows, create_small_df, unpack_rows, with_offsets
from orderloom.scaling.scratch import materialize
from orderloom.scaling.skew import broadcast_if_small, join_lookup

Source = str | None
SourcePattern = tuple[Source, ...]

# A pattern's cost is quadratic in its passes, approximated by this many linear segments per pass.
STEPS_PER_PASS = 16


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def source_order(source: Source) -> tuple[bool, str]:
    """Return a sort key that orders sources by code point, nulls last."""
    return source is None, source or ""


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float,
    max_passes: float,
) -> dict[Source, float]:
    """Split `budget` by weight, redistributing any excess over `max_passes` times source size."""
    targets = dict.fromkeys(sizes, 0.0)
    active_sources = [source for source in sizes if weights.get(source, 0) > 0]
    remaining_weight = sum(weights[source] for source in active_sources)
    for source in sorted(
        active_sources, key=lambda source: sizes[source] / weights[source]
    ):
        share = budget * weights[source] / remaining_weight
        targets[source] = float(min(share, max_passes * sizes[source]))
        budget -= targets[source]
        remaining_weight -= weights[source]
    return targets


def solve_min_cost_flow(
    patterns: Mapping[SourcePattern, int],
    quotas: Mapping[Source, int],
    max_passes: float,
) -> dict[Source, Counter[SourcePattern]]:
    """Return each source's allocation per pattern, maximizing quota fulfilment at minimum cost.

    Uses the successive shortest path algorithm. Only edges into patterns have a cost, so any path
    that starts with the cheapest remaining cost segment is a shortest path.
    """
    flow: dict[Source, Counter[SourcePattern]] = defaultdict(Counter)
    unmet_quotas, used = Counter(quotas), Counter()
    # Patterns with no path to an unmet quota. They stay blocked because unmet quotas only shrink.
    blocked: set[SourcePattern] = set()
    passes = 0.0
    while passes < max_passes and unmet_quotas.total():
        passes = min(max_passes, passes + 1 / STEPS_PER_PASS)
        for pattern, size in patterns.items():
            while pattern not in blocked and (
                capacity := int(size * passes) - used[pattern]
            ):
                used[pattern] += _augment_flow(
                    pattern, capacity, flow, unmet_quotas, blocked
                )
    return {source: +allocation for source, allocation in flow.items()}


def _augment_flow(
    start: SourcePattern,
    capacity: int,
    flow: dict[Source, Counter[SourcePattern]],
    unmet_quotas: Counter[Source],
    blocked: set[SourcePattern],
) -> int:
    """Push up to `capacity` from `start` to an unmet quota, rerouting existing flow as needed."""
    # An augmenting path alternates between forward edges (add flow) and reverse edges (cancel it).
    paths = {start: ()}
    queue = deque([start])
    visited = set()
    while queue:
        pattern = queue.popleft()
        for source in (source for source in pattern if source not in visited):
            visited.add(source)
            path = (*paths[pattern], (source, pattern))
            if unmet_quotas[source]:
                amount = min(
                    capacity, unmet_quotas[source], *(flow[s][p] for s, p in path[1::2])
                )
                for i, (edge_source, edge_pattern) in enumerate(path):
                    flow[edge_source][edge_pattern] += -amount if i % 2 else amount
                unmet_quotas[source] -= amount
                return amount
            for next_pattern in +flow[source]:
                if next_pattern not in paths and next_pattern not in blocked:
                    paths[next_pattern] = (*path, (source, next_pattern))
                    queue.append(next_pattern)
    blocked.update(paths)
    return 0


def _empty_sources_array() -> Column:
    return F.array().cast("array<string>")


@dataclass(frozen=True)
class SourcePool:
    """Rows to sample mixes from, with their total size per source pattern."""

    patterns: dict[SourcePattern, int]
    _keyed: DataFrame
    _summary: DataFrame

    @classmethod
    def of(
        cls,
        df: DataFrame,
        sources: Column,
        size: Column,
        row_id: Column,
        seed: int = 0,
        max_patterns: int = 100_000,
    ) -> "SourcePool":
        """Build a pool from `df`, where the `sources` array lists each row's sources.

        A null element is a valid source, while a null or empty array means no source. A null size
        counts as 0. `row_id` and `seed` determine the sampling order, and rows with the same
        pattern and `row_id` are sampled together. Raises ValueError if `max_patterns` is exceeded.
        """
        source_array = F.coalesce(sources.cast("array<string>"), _empty_sources_array())
        keyed_df = pack_rows(
            df,
            pattern=F.array_sort(F.array_distinct(source_array)),
            draw=F.xxhash64(F.lit(seed), row_id),
            weight=F.coalesce(size, F.lit(0)).cast("long"),
        ).withColumn("key", F.to_json("pattern"))
        summary_df = materialize(keyed_df.drop("row"))
        totals = (
            summary_df.groupBy("pattern")
            .sum("weight")
            .orderBy("pattern")
            .take(max_patterns + 1)
        )
        if len(totals) > max_patterns:
            raise ValueError(f"more than {max_patterns} combinations of sources")
        return cls(
            {tuple(pattern): total for pattern, total in totals}, keyed_df, summary_df
        )

    @property
    def source_sizes(self) -> dict[Source, int]:
        """The size of each source, in `source_order`. A shared row counts for all its sources."""
        sizes = Counter()
        for pattern, size in self.patterns.items():
            sizes.update(dict.fromkeys(pattern, size))
        return {source: sizes[source] for source in sorted(sizes, key=source_order)}

    def select(self, targets: Mapping[Source, float], max_passes: float) -> DataFrame:
        """Return all rows with a `taken_for` array listing a source each time the row is sampled.

        Each row is sampled at most `ceil(max_passes)` times. Rows are never split, so a source may
        miss its target by half a row at each range boundary. Infeasible targets are filled as far
        as possible. An existing `taken_for` column is replaced.
        """
        return unpack_rows(self._taken(targets, max_passes), "taken_for")

    def mix(self, targets: Mapping[Source, float], max_passes: float) -> DataFrame:
        """Return each row unchanged, repeated as many times as `select` samples it."""
        return unpack_rows(
            self._taken(targets, max_passes).select("row", F.explode("taken_for"))
        )

    def _taken(self, targets: Mapping[Source, float], max_passes: float) -> DataFrame:
        quotas = {source: round(target) for source, target in targets.items()}
        ranges_df = self._stretches(
            solve_min_cost_flow(self.patterns, quotas, max_passes)
        )
        joined_df = join_lookup(
            self._keyed, self._draws(ranges_df), "key", "left", self._summary
        )
        matches = F.filter(
            "draws", lambda x: F.col("draw").between(x["first"], x["last"])
        )
        return joined_df.withColumn(
            "taken_for", F.coalesce(matches["source"], _empty_sources_array())
        )

    def _stretches(self, flow: Mapping[Source, Counter[SourcePattern]]) -> DataFrame:
        """Return the [`start`, `end`) offset range assigned to each source per pattern and pass."""
        ranges, offsets = [], Counter()
        for source in sorted(flow, key=source_order):
            for pattern, amount in flow[source].items():
                size = self.patterns[pattern]
                while amount:
                    start = offsets[pattern] % size
                    length = min(amount, size - start)
                    ranges.append(
                        (len(ranges), list(pattern), source, start, start + length)
                    )
                    offsets[pattern] += length
                    amount -= length
        schema = (
            "stretch int, pattern array<string>, source string, start long, end long"
        )
        ranges_df = create_small_df(self._summary.sparkSession, ranges, schema)
        return ranges_df.withColumn("key", F.to_json("pattern")).drop("pattern")

    def _draws(self, ranges_df: DataFrame) -> DataFrame:
        """Return, per pattern, the min and max `draw` of rows whose midpoint is in each range."""
        weights_df = self._summary.groupBy("key", "draw").agg(
            F.sum("weight").alias("weight")
        )
        midpoint = F.col("offset") + F.shiftright("weight", 1)
        bounds_df = (
            with_offsets(weights_df, "key", self._summary)
            .join(broadcast_if_small(ranges_df), "key")
            .where((F.col("start") <= midpoint) & (midpoint < F.col("end")))
            .groupBy("key", "source", "stretch")
            .agg(F.min("draw").alias("first"), F.max("draw").alias("last"))
        )
        hash_ranges = F.sort_array(
            F.collect_list(F.struct("stretch", "source", "first", "last"))
        )
        return materialize(bounds_df.groupBy("key").agg(hash_ranges.alias("draws")))
