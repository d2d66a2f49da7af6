"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes a Spark session, the previous stage's output, and the dataset directory. All but the last
preserve their input columns. Null and empty texts pass through the first three stages and are never sampled
into the mix. Duplicate rows are deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerloom.llm.corpus import read_table, store
from brokerloom.llm.jaccard_join import keep_one_per_class
from brokerloom.llm.pieces import encode_pieces
from brokerloom.llm.queries import build_default_mix, fit_default_toxicity_model
from brokerloom.llm.repeated_passages import remove_repeated_passages
from brokerloom.llm.toxicity import remove_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the dataset's labels."""
    return remove_toxic(docs, fit_default_toxicity_model(spark, data_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return keep_one_per_class(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove repeated passages of at least 200 bytes, and drop documents that become empty."""
    return remove_repeated_passages(docs).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample each document up to three times to match the target source weights."""
    return build_default_mix(docs).documents


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token ids, and flag whether they decode back to the original."""
    return encode_pieces(docs).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_to_weights),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents. Each output is written as Parquet and read by the next stage."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, data_dir))
    return docs
