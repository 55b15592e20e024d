"""Named corpus queries, each applying one operator to a full table in the input directory."""

import math
from datetime import datetime
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm import (
    context_mixing,
    decontamination,
    language,
    mixing,
    neighbours,
    secret_scan,
    sharding,
    simhash,
    toxicity,
    unigrams,
    warc,
)
from orderloom.llm.rows import create_small_df
from orderloom.scaling.scratch import materialize, create_scratch_folder
from orderloom.scaling.skew import broadcast_if_small
from orderloom.session import with_default_settings

SHARDS = 24

# Rows whose id is a multiple of QUERY_EVERY are queries, each returning up to NEIGHBOURS results.
QUERY_EVERY, NEIGHBOURS = 50, 5

# Each model's holdout fold, as arguments to `in_fold`.
LANGUAGE_MODEL_FOLD = (7, 2)
TOXICITY_FOLD = (3, 1)
LANGUAGE_ID_FOLD = (4, 2)

# Source weights (assigned round-robin), mix size relative to the corpus, and max passes per source.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_PASSES = 2

# Pages have no capture timestamp, so use a fixed one to keep the archives reproducible.
CAPTURED_AT = datetime(2025, 7, 1)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return with_default_settings(spark).read.parquet(f"{data_dir}/{table_name}.parquet")


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether `crc32(doc_id) % num_folds` equals `fold`. A null id is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def compute_mix_targets(pool: mixing.SourcePool) -> dict[mixing.Source, float]:
    """Compute the target word count for each source in the mix."""
    sizes = pool.source_sizes
    weights = dict(zip(sizes, cycle(SOURCE_WEIGHTS)))
    return mixing.compute_capped_targets(
        sizes, weights, MIX_SHARE * sum(sizes.values()), MAX_PASSES
    )


def build_toxicity_model(
    spark: SparkSession, docs_df: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Train a classifier on `docs_df` and the labels in `data_dir`, excluding the holdout fold."""
    labels_df = read_table(spark, data_dir, "labels").where(~in_fold(*TOXICITY_FOLD))
    return toxicity.train_toxicity_model(docs_df, labels_df)


def found_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect secrets in each document: full rule matches and tokens with the same formats."""
    docs_df = read_table(spark, data_dir, "documents")
    formats = secret_scan.train_secret_formats(
        secret_scan.extract_credentials(docs_df), docs_df
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return F.array_join(formatted, ",")

    scanned_df = docs_df.select(
        "doc_id", secret_scan.find_secret_spans("text", formats).alias("secrets")
    )
    return scanned_df.withColumn(
        "found", secret_scan.full_match_spans("secrets")
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.RULES
        ),
        F.sha2(format_spans(filter_spans(*secret_scan.RULES)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("found")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under context mixing and a unigram baseline."""
    docs_df = read_table(spark, data_dir, "documents").select(
        "doc_id", in_fold(*LANGUAGE_MODEL_FOLD).alias("held_out"), "text"
    )
    train_df = docs_df.where(~F.col("held_out"))
    counts = unigrams.count_unigrams(train_df)
    model = context_mixing.train_context_model(train_df)
    scored_df = context_mixing.score_texts(
        docs_df, model, words=unigrams.build_word_lookup(counts)
    )
    return unigrams.score_unigrams(scored_df, counts, looked_up="words").select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(counts.tokens).cast("long").alias("train_tokens"),
        "base_score",
        (F.col("bits") * -math.log10(2)).alias("score"),
        "bits_per_byte",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by byte size, co-locating identical texts."""
    text = F.coalesce("text", F.lit(""))
    doc_stats_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        sharding.stored_bytes("text").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    sharded_df = sharding.assign_shards(
        materialize(doc_stats_df),
        SHARDS,
        F.col("size"),
        F.col("text_hash"),
        F.col("doc_id"),
    )
    return sharded_df.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for each id divisible by 50."""
    index = neighbours.VectorIndex.build(read_table(spark, data_dir, "embeddings"))
    return index.search(F.col("vec_id") % QUERY_EVERY == 0, NEIGHBOURS)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark, by matched words and items."""
    overlap_df = decontamination.find_overlap(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it meets the rejection threshold."""
    docs_df = read_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(
        docs_df, build_toxicity_model(spark, docs_df, data_dir)
    ).select(
        "doc_id",
        in_fold(*TOXICITY_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a weighted mix sized at 150% of the corpus."""
    doc_stats_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        mixing.word_count("text").alias("size"),
        F.xxhash64("doc_id", "text").alias("identity"),
    )
    pool = mixing.SourcePool.of(
        materialize(doc_stats_df), F.array("source"), F.col("size"), F.col("identity")
    )
    targets = compute_mix_targets(pool)
    source_stats = (
        (source, size, targets[source]) for source, size in pool.source_sizes.items()
    )
    sources_df = create_small_df(
        spark, source_stats, "name string, source_size long, target double"
    )
    return (
        pool.select(targets, MAX_PASSES)
        .join(broadcast_if_small(sources_df), F.col("source").eqNullSafe(F.col("name")))
        .withColumn("taken", F.col("size") * F.size("taken_for"))
        .select("doc_id", "size", "source_size", "target", "taken", "source")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate cluster.

    Clusters are connected components of fingerprints within a Hamming distance of 3.
    """
    clusters_df = simhash.cluster_near_duplicates(
        read_table(spark, data_dir, "documents")
    )
    return clusters_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def identified_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language whose model best compresses each document, with its probability."""
    docs_df = read_table(spark, data_dir, "documents")
    is_holdout = in_fold(*LANGUAGE_ID_FOLD)
    predictions_df = language.identify_languages(
        docs_df, language.train_language_models(docs_df.where(~is_holdout))
    )
    return predictions_df.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write pages as WARC, with revisit records for duplicates, and return the verified records."""
    path = str(output or f"{create_scratch_folder(spark)}/archives")
    warc.write_warc(read_table(spark, data_dir, "pages"), path, CAPTURED_AT)
    fields = F.col("fields")
    stored_bytes = F.when(fields["warc-type"] == "response", F.length("payload"))
    content_length = F.col("http_fields")["content-length"].cast("long")
    return warc.read_warc(spark, path).select(
        fields[warc.PAGE_ID_FIELD.lower()].cast("long").alias("page_id"),
        F.coalesce(stored_bytes, content_length).alias("payload_bytes"),
        F.substring_index(fields["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        fields["warc-type"].alias("record_type"),
        fields[warc.ORIGINAL_ID_FIELD.lower()].cast("long").alias("refers_to"),
    )
