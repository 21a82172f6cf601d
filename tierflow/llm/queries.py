"""Corpus queries that take ``(spark, data_dir)`` and each run one operator over a full table.

``data_dir`` contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, toxic), ``pages``
(page_id, url, html) and ``embeddings`` (vec_id, embedding, label) as ``<name>.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from tierflow.llm import (
    bpe,
    embedding_dedup,
    maxent,
    mixing,
    sharding,
    simhash,
    toxicity,
    url_filter,
    warc,
)
from tierflow.llm.url_filter import ALLOW, BLOCK, UrlRule
from tierflow.session import create_temp_dir

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
SHARDS = 24
RANK_FILE = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int) -> Column:
    """Return whether a document hashes to the given fold out of five. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(fold)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model, holding out fold 0 for evaluation."""
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(0))
    return toxicity.fit(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label."""
    score = train_toxicity_model(spark, data_dir).score("text")
    scored_df = read_table(spark, data_dir, "documents").select(
        "doc_id", in_fold(0).alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC with payload deduplication, then read back and index the archives."""
    archive_dir = create_temp_dir(spark)
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.build_page_index(warc.read_archives(spark, archive_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, segmenting names by the pages' word counts."""
    pages = read_table(spark, data_dir, "pages")
    return url_filter.classify_urls(pages, URL_RULES, url_filter.count_words(pages))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate component."""
    components = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label near-duplicate links and whether it represents its group."""
    return embedding_dedup.find_near_duplicates(
        read_table(spark, data_dir, "embeddings")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained with fold 1 held out."""
    docs = read_table(spark, data_dir, "documents")
    model = maxent.train(docs.filter(~in_fold(1)))
    return model.score(docs).select(
        "doc_id",
        in_fold(1).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard after scaling out by one.

    The existing shards fill two regions, so the new shard starts a third and rows move only to
    that shard. A document's size is its UTF-8 text length plus eight bytes for the id.
    """
    text_bytes = coalesce(col("text").cast("binary"), lit(b""))
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text_bytes).cast("long") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    scaled_out_shard = sharding.assign_shard(
        col("doc_id"), sharding.build_uniform_layout(SHARDS + 1)
    )
    assigned_df = sharding.assign(records, sharding.build_uniform_layout(SHARDS))
    return assigned_df.withColumn("grown_shard", scaled_out_shard)


def plan_training_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix with round-robin weights 5, 2 and 1, a 150% word budget and at most two epochs."""
    return mixing.plan_mix(docs, weights=(5, 2, 1), budget_share=1.5, max_epochs=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the training mix samples from each document."""
    return plan_training_mix(read_table(spark, data_dir, "documents")).report()


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's ``token_ids``, token count and digests of the ids and decoded text."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    token_ids = col("token_ids")
    return bpe.encode(docs, bpe.Vocabulary.read(path), round_trip=True).select(
        "doc_id",
        size(token_ids).cast("long").alias("n_tokens"),
        sha2(array_join(token_ids.cast("array<string>"), " "), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        token_ids,
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests for verifying its encoding and round trip."""
    return tokenize_documents(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("token_ids")
