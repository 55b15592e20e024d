"""Helpers for small test corpora. All words, insults and credentials in the tests are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.comparing import make_df

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
}

EDGE_CASE_TEXTS = [
    *(None, "", " \t\r\n", "One", " two\x0bWORDS\x0c", "123 ... 456", "nul\x00byte"),
    *("İstanbul ÉCOLE Straße K", "no break here \x85 \x1f", "🪑 日本語 🪑"),
]

# Names that the operators use for their output and intermediate columns.
COLLIDING_COLUMNS = (
    *(
        "row",
        "key",
        "group",
        "draw",
        "weight",
        "size",
        "offset",
        "lane",
        "count",
        "label",
        "id",
    ),
    *(
        "_salt",
        "_place",
        "fingerprint",
        "overlap",
        "digest",
        "best",
        "pattern",
        "word",
        "a.b",
    ),
    *(
        "score",
        "shard",
        "slot",
        "taken_for",
        "n_words",
        "bits",
        "n_tokens",
        "lang_pred",
        "rank",
    ),
)


def vocabulary(syllables, count=400, seed=0):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(count)
    ]


WORDS = vocabulary("ta ne ri so lu ka mi en or al")


def prose(seed, length, words=WORDS):
    """Generate a text of `length` words, sampled from `words` with Zipf-like weights."""
    weights = [1 / (rank + 3) for rank in range(len(words))]
    return " ".join(random.Random(seed).choices(words, weights, k=length))


def make_edge_case_rows(long_text_words=450_000):
    """Build rows with edge-case texts, a multi-chunk text, and null and duplicate ids and rows."""
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, prose(-1, long_text_words), "x" * 70_000], start=-3
        )
    )
    return [*rows, (None, "no id"), (None, None), *[(900, "twice over")] * 2, (900, "")]


def make_docs_df(spark, rows, ddl="doc_id long, text string"):
    """Create a multi-partition DataFrame from `rows`, adding any missing `COLLIDING_COLUMNS`."""
    df = make_df(spark, rows, ddl)
    extra_columns = (
        F.lit("extra").alias(name)
        for name in COLLIDING_COLUMNS
        if name not in df.columns
    )
    return df.select("*", *extra_columns).repartition(3)


def assert_extra_columns_preserved(df, *replaced):
    """Assert that each of `COLLIDING_COLUMNS` appears once, unchanged unless in `replaced`."""
    assert len(set(df.columns)) == len(df.columns) and set(COLLIDING_COLUMNS) <= set(
        df.columns
    )
    preserved_df = df.select(
        [F.col(f"`{name}`") for name in COLLIDING_COLUMNS if name not in replaced]
    )
    assert set(preserved_df.first()) == {"extra"}


def write_corpus(folder, **tables):
    """Write all corpus tables to `folder`. Omitted tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, ddl in TABLES.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=False)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), f"{folder}/{name}.parquet"
        )
    return str(folder)


def read_rows(folder, name, *columns):
    table = pq.read_table(f"{folder}/{name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))
