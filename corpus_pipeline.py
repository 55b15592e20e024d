"""Five-stage pipeline that turns raw documents into balanced training shards.

Each stage takes the Spark session, the previous stage's output, and the input directory containing
the labels and benchmark. Intermediate results are written to shared storage, so losing an executor
requires recomputing at most part of one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom import build_session
from orderloom.llm import decontamination, mixing, queries, sharding, simhash, toxicity
from orderloom.scaling.scratch import create_scratch_folder, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Keep all documents if there are no labels."""
    return toxicity.drop_toxic(docs, queries.build_toxicity_model(spark, docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID per SimHash cluster. Texts with no words form one cluster."""
    return simhash.drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word n-gram with the benchmark. Rows with null text are kept."""
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, so that each appears zero, one or two times.

    Null is treated as a separate source. Sources with no words contribute no rows.
    """
    word_count = mixing.word_count("text")
    doc_hash = F.xxhash64("doc_id", "text")
    pool = mixing.SourcePool.of(docs, F.array("source"), word_count, doc_hash)
    return pool.mix(queries.compute_mix_targets(pool), queries.MAX_PASSES)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `shard` and `slot` columns. Identical texts, including nulls, go to the same shard."""
    size_bytes = sharding.stored_bytes("text")
    return sharding.assign_shards(
        docs, queries.SHARDS, size_bytes, F.col("text"), F.col("doc_id")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all `STAGES` on `documents`, preserving extra columns. Empty input yields no rows."""
    docs = queries.read_table(spark, sf_dir, "documents")
    scratch_dir = create_scratch_folder(spark)
    for name, stage in STAGES:
        with scratch_scope():
            stage_df = stage(spark, docs, sf_dir)
            stage_df.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a corpus into balanced training shards."
    )
    parser.add_argument(
        "--input", required=True, help="holds documents, labels and benchmark"
    )
    parser.add_argument("--output", required=True, help="a new folder for the shards")
    parser.add_argument(
        "--master", help="a Spark master such as local[8] (default: as submitted)"
    )
    args = parser.parse_args()
    sharding.write_shards(run(build_session(args.master), args.input), args.output)


if __name__ == "__main__":
    main()
