"""Approximate cosine nearest-neighbour search using multi-index hashing of learned binary codes.

Rows and queries are partitioned into blocks of bounded size, and each task searches one row block
for one query block. It expands each query's Hamming radius until any closer vector is very likely
covered, then reranks all candidates by exact cosine similarity. Candidate lists are never capped.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from orderloom.llm.multi_index import HammingBall, MultiIndex, Quantizer
from orderloom.scaling.scratch import materialize
from orderloom.scaling.windows import get_top_n_per_group

# Target number of vector components per block, and a minimum block count for parallelism.
BLOCK_VALUES, _MIN_BLOCKS = 1 << 22, 8

_NEIGHBOURS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


class _Block:
    """A block of index rows as NumPy arrays, sorted by id."""

    def __init__(self, rows: pa.Table) -> None:
        rows = rows.sort_by("vec_id")
        self.ids = rows["vec_id"].to_numpy()
        self.codes = _to_matrix(rows["code"]).view(np.uint64)
        self.vectors, self.norms = _scale_embeddings(rows["embedding"])

    def cosines(
        self, rows: np.ndarray, query_block: "_Block", query_idx: int
    ) -> np.ndarray:
        # Sum row by row so identical vectors get identical scores regardless of position.
        dot_products = (self.vectors[rows] * query_block.vectors[query_idx]).sum(axis=1)
        return dot_products / (self.norms[rows] * query_block.norms[query_idx])


# Given a row block and a query block, builds a function: query index -> (row indices, cosines).
_SearchFactory = Callable[
    [_Block, _Block], Callable[[int], tuple[np.ndarray, np.ndarray]]
]


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)


def _scale_embeddings(
    embeddings: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return scaled vectors and their norms. Power-of-two scaling is exact and avoids overflow."""
    vectors = _to_matrix(embeddings).astype(np.float64)
    vectors = np.ldexp(vectors, -np.frexp(abs(vectors).max(axis=1, keepdims=True))[1])
    return vectors, np.sqrt((vectors * vectors).sum(axis=1))


def _l2_normalize(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors, norms = _scale_embeddings(embeddings)
    return vectors / norms[:, None]


@dataclass(frozen=True)
class VectorIndex:
    """Materialized `rows` (`vec_id`, `embedding`, `code`) and the quantizer that encoded them."""

    rows: DataFrame
    quantizer: Quantizer

    @classmethod
    def build(
        cls, vectors_df: DataFrame, bits: int = 256, sample_rows: int = 8192
    ) -> "VectorIndex":
        """Index the valid rows of `vectors_df` (`vec_id`, `embedding`) with codes of length `bits`.

        `bits` must be a multiple of 64. The quantizer is fitted on about `sample_rows` rows.
        Rows are dropped if the id is null or the vector is null, zero, non-finite, contains a null
        or differs from the most common dimension. Duplicate ids keep the lexicographically smallest
        vector. Other columns are ignored, and an empty index returns no results.
        """
        is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
        valid_df = vectors_df.select(F.col("vec_id").cast("long"), "embedding").where(
            F.isnotnull("vec_id")
            & is_finite
            & F.exists("embedding", lambda value: value != 0)
        )
        dim_counts_df = valid_df.groupBy(F.size("embedding").alias("length")).count()
        _, dim = dim_counts_df.agg(F.max(F.struct("count", "length"))).first()[0] or (
            0,
            0,
        )
        deduped_df = get_top_n_per_group(
            valid_df.where(F.size("embedding") == dim), ["vec_id"], ["embedding"]
        )
        deduped_df = materialize(deduped_df)

        is_sampled = (
            F.pmod(F.xxhash64("vec_id"), F.lit(max(1, deduped_df.count())))
            < sample_rows
        )
        sample = deduped_df.where(is_sampled).toArrow().sort_by("vec_id")["embedding"]
        quantizer = Quantizer.fit(
            _l2_normalize(sample) if len(sample) else np.eye(max(1, dim)), bits
        )

        @F.arrow_udf("array<long>")
        def encode(embeddings: pa.Array) -> pa.Array:
            return pa.array(
                list(quantizer.codes(_l2_normalize(embeddings)).view(np.int64))
            )

        return cls(
            materialize(deduped_df.withColumn("code", encode("embedding"))), quantizer
        )

    def search(
        self,
        is_query: Column,
        k: int,
        confidence: float = 0.95,
        block_values: int = BLOCK_VALUES,
    ) -> DataFrame:
        """Find the approximate `k` nearest neighbours of each row matching `is_query`.

        Returns `query_id`, a 1-based `rank`, `vec_id` and the cosine `score`. Self-matches are
        excluded and ties go to the smaller id. If there are fewer than `k` other rows, all are
        returned. `confidence` is roughly the minimum probability of finding a true neighbour.
        """
        quantizer = self.quantizer

        def build_ann_search(row_block: _Block, query_block: _Block) -> Callable:
            index = MultiIndex(row_block.codes)

            def find_candidates(query_idx: int) -> tuple[np.ndarray, np.ndarray]:
                unit_query = (
                    query_block.vectors[query_idx] / query_block.norms[query_idx]
                )
                ball = HammingBall(index, query_block.codes[query_idx])
                target_radius = index.bits
                candidates = np.empty(0, np.int64)
                scores = np.empty(0)
                while ball.radius < target_radius:
                    new_rows = ball.grow(min(target_radius, ball.radius + index.tables))
                    new_rows = new_rows[
                        row_block.ids[new_rows] != query_block.ids[query_idx]
                    ]
                    candidates = np.append(candidates, new_rows)
                    scores = np.append(
                        scores, row_block.cosines(new_rows, query_block, query_idx)
                    )
                    if len(scores) >= k:
                        kth_score = np.partition(scores, -k)[-k]
                        target_radius = quantizer.radius(
                            unit_query, kth_score, confidence
                        )
                return candidates, scores

            return find_candidates

        return self._nearest(is_query, k, build_ann_search, block_values)

    def recall(
        self,
        results_df: DataFrame,
        is_query: Column,
        k: int,
        block_values: int = BLOCK_VALUES,
    ) -> float:
        """Compute recall@k of `results_df` against an exact brute-force search."""

        def build_exact_search(row_block: _Block, query_block: _Block) -> Callable:
            def find_candidates(query_idx: int) -> tuple[np.ndarray, np.ndarray]:
                candidates = np.flatnonzero(row_block.ids != query_block.ids[query_idx])
                return candidates, row_block.cosines(candidates, query_block, query_idx)

            return find_candidates

        hits_df = results_df.select("query_id", "vec_id", F.lit(1).alias("hit"))
        ground_truth_df = self._nearest(is_query, k, build_exact_search, block_values)
        joined_df = ground_truth_df.join(
            hits_df, ["query_id", "vec_id"], "left"
        ).fillna({"hit": 0})
        return joined_df.agg(F.coalesce(F.avg("hit"), F.lit(1.0))).first()[0]

    def _nearest(
        self,
        is_query: Column,
        k: int,
        search_factory: _SearchFactory,
        block_values: int,
    ) -> DataFrame:
        queries_df = self.rows.where(is_query)
        rows_per_block = max(1, block_values // len(self.quantizer.centre))
        num_row_blocks = max(_MIN_BLOCKS, -(-self.rows.count() // rows_per_block))
        num_query_blocks = max(1, -(-queries_df.count() // rows_per_block))

        def search_block(rows: pa.Table, queries: pa.Table) -> pa.Table:
            results = []
            if len(rows) and len(queries):
                row_block = _Block(rows)
                query_block = _Block(queries)
                find_candidates = search_factory(row_block, query_block)
                for query_idx, query_id in enumerate(query_block.ids):
                    candidates, scores = find_candidates(query_idx)
                    for i in np.lexsort((candidates, -scores))[:k]:
                        values = query_id, row_block.ids[candidates[i]], scores[i]
                        results.append(
                            dict(zip(_NEIGHBOURS_SCHEMA.names, values, strict=True))
                        )
            return pa.Table.from_pylist(results, _NEIGHBOURS_SCHEMA)

        block_cols = ("row_block", "query_block")
        grouped_rows = _replicate_across_blocks(
            self.rows, block_cols, (num_row_blocks, num_query_blocks)
        ).groupBy(*block_cols)
        grouped_queries = _replicate_across_blocks(
            queries_df, block_cols[::-1], (num_query_blocks, num_row_blocks)
        ).groupBy(*block_cols)
        candidates_df = grouped_rows.cogroup(grouped_queries).applyInArrow(
            search_block, from_arrow_schema(_NEIGHBOURS_SCHEMA)
        )
        top_k_df = get_top_n_per_group(
            candidates_df, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
        )
        return top_k_df.select("query_id", "rank", "vec_id", "score")


def _replicate_across_blocks(
    rows: DataFrame, block_cols: tuple[str, str], block_counts: tuple[int, int]
) -> DataFrame:
    """Hash each row to a block and replicate it for every block on the other cogroup side."""
    own_block = F.pmod(F.hash("vec_id"), F.lit(block_counts[0]))
    other_block = F.explode(F.sequence(F.lit(0), F.lit(block_counts[1] - 1)))
    # Re-alias the columns to avoid ambiguous references when both sides read the same table.
    columns = (F.col(name).alias(name) for name in rows.columns)
    return rows.select(
        *columns, own_block.alias(block_cols[0]), other_block.alias(block_cols[1])
    )
