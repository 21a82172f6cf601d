"""Corpus preprocessing pipeline: toxicity filtering, near-deduplication, source mixing, tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory. Its output is
materialized to Parquet and read back as the next stage's ``docs``, so losing an executor only
requires recomputation within the current stage.
"""

from pyspark.sql import DataFrame, SparkSession

from tierflow.llm import queries, simhash, toxicity
from tierflow.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the corpus labels and drop the documents it flags."""
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each cluster linked by a SimHash Hamming distance of at most 2."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the training mix."""
    return queries.plan_training_mix(docs).documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs, with digests of the IDs and of the decoded bytes."""
    return queries.tokenize_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus's ``documents`` table."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
