"""Test SimHash clustering against a brute-force pairwise comparison of fingerprints."""

import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from orderloom.llm import bit_slices, queries, simhash
from tests.comparing import assert_same_rows, make_df, collect_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_docs_df,
    make_edge_case_rows,
    prose,
    read_rows,
)

pytestmark = pytest.mark.side_by_side


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(adjacency):
    """Label each node of a symmetric adjacency matrix with the lowest index in its component."""
    labels = np.arange(len(adjacency))
    while (
        (next_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1))
        < labels
    ).any():
        labels = next_labels
    return labels


def close(codes, radius=3):
    codes = np.array(codes, np.uint64)
    return np.bitwise_count(codes[:, None] ^ codes) <= radius


def reference_clusters(rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    labels = reference_components(close(fingerprints))
    for (doc_id, _), fingerprint, label in zip(rows, fingerprints, labels, strict=True):
        member_ids = [
            rows[i][0]
            for i in np.flatnonzero(labels == label)
            if rows[i][0] is not None
        ]
        yield doc_id, fingerprint, min(member_ids, default=None)


def random_walk(count, bits=64, seed=0):
    """Generate distinct codes by flipping a few of the lowest `bits` bits of an earlier code."""
    rng, codes = random.Random(seed), [2**64 - 1, 0]
    while len(set(codes)) < count:
        base_code, flipped_bits = rng.choice(codes), rng.sample(
            range(bits), rng.randint(2, 6)
        )
        codes.append(base_code ^ sum(1 << bit for bit in flipped_bits))
    return list(set(codes))


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 9])
def test_bit_slices_find_exactly_the_pairs_within_radius_in_each_range(radius):
    codes = np.array(random_walk(2500) * 2, np.uint64)
    bounds = np.random.default_rng(0).integers(0, len(codes) + 1, (2, len(codes)))
    starts, ends = np.sort(bounds, axis=0)
    actual = np.zeros((len(codes), len(codes)), bool)
    for left, right in bit_slices.find_pairs_within_radius(codes, starts, ends, radius):
        actual[left, right] = True
    indices = np.arange(len(codes))
    in_range = (starts[:, None] <= indices) & (indices < ends[:, None])
    assert np.array_equal(actual, close(codes, radius) & in_range)


@pytest.mark.parametrize(
    ("tile_size", "radius"), [(simhash.TILE_SIZE, 3), (50, 3), (100, 4)]
)
def test_tiled_spanning_edges_preserve_connected_components(
    strained, tile_size, radius
):
    session = strained.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "170")
    codes = np.array(sorted({*random_walk(300), *random_walk(400, bits=30)}), np.uint64)
    fingerprints_df = session.createDataFrame(
        pa.table({"fingerprint": codes.view(np.int64)})
    )
    edges = np.array(
        collect_rows(simhash.find_spanning_edges(fingerprints_df, radius, tile_size))
    ).view(np.uint64)
    adjacency = np.eye(len(codes), dtype=bool)
    adjacency[tuple(np.searchsorted(codes, edges).T)] = True
    np.testing.assert_array_equal(
        reference_components(adjacency | adjacency.T),
        reference_components(close(codes, radius)),
    )


def test_dense_cluster_yields_far_fewer_edges_than_pairs(spark):
    codes = [(1 << a | 1 << b,) for a in range(30) for b in range(a)]
    edges_df = simhash.find_spanning_edges(make_df(spark, codes, "fingerprint long"), 4)
    assert edges_df.count() < 15 * len(codes)


ROWS = [
    *make_edge_case_rows(40_000),
    *((n, f"{prose(n % 3, 500)} edit{n}") for n in range(200, 260)),
    *((n, prose(77, 20).upper() if n % 2 else prose(77, 20)) for n in range(300, 420)),
    *[
        (None, prose(77, 20)),
        (None, "no id"),
        (200, prose(2, 500)),
        (200, "another text"),
    ],
]


def test_clusters_edge_case_rows_duplicates_and_near_duplicates(strained):
    actual = collect_rows(simhash.cluster_near_duplicates(make_docs_df(strained, ROWS)))
    assert_same_rows(
        [(doc_id, fingerprint % 2**64, label) for doc_id, fingerprint, label in actual],
        list(reference_clusters(ROWS)),
    )


def test_deduplication_keeps_exactly_one_row_per_cluster(strained):
    deduplicated_df = simhash.drop_near_duplicates(make_docs_df(strained, ROWS))
    rows = collect_rows(deduplicated_df.select("doc_id", "text"))
    clusters = list(reference_clusters(ROWS))
    labels = reference_components(
        close([fingerprint for _, fingerprint, _ in clusters])
    )
    assert sorted(labels[ROWS.index(row)] for row in rows) == sorted(set(labels))
    assert all(row[0] == clusters[ROWS.index(row)][2] for row in rows)
    assert_extra_columns_preserved(deduplicated_df)


def test_near_duplicates_query_on_sample_documents(spark, samples):
    rows = read_rows(samples / "sf0.01", "documents", "doc_id", "text")
    expected = [
        (doc_id, f"{fingerprint:016x}", label)
        for doc_id, fingerprint, label in reference_clusters(rows)
    ]
    assert_same_rows(
        collect_rows(queries.near_duplicates(spark, samples / "sf0.01")), expected
    )
