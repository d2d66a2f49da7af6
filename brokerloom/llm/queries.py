"""Queries that run the operators with production settings, given a Spark session and a dataset directory.

The directory holds ``documents.parquet`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``), ``labels.parquet``
(``doc_id``, ``quality``, ``toxic``, for some documents) and ``embeddings.parquet`` (``vec_id``, ``embedding``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerloom.llm.corpus import broadcast_if_small, in_fold, read_table, store
from brokerloom.llm.jaccard_join import cluster_near_duplicates
from brokerloom.llm.language_model import score_with_language_model
from brokerloom.llm.mixing import MixResult, weight_round_robin, mix_sources
from brokerloom.llm.pieces import encode_pieces
from brokerloom.llm.quality_classifier import fit_quality_model, score_quality
from brokerloom.llm.quality_rules import apply_quality_rules, fit_likelihood_ratio
from brokerloom.llm.repeated_passages import mark_repeated_passages
from brokerloom.llm.token_shards import read_token_shards, write_token_shards
from brokerloom.llm.top_k import quantize, top_k_by_inner_product
from brokerloom.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from brokerloom.session import work_folder
from brokerloom.sources.scratch import ScratchSpace

SOURCE_WEIGHTS = (5, 2, 1)


def label_is_held_out() -> Column:
    """Return a predicate for the 20% holdout set, whose labels must not be used for training."""
    return in_fold(0, 5)


def read_training_labels(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``doc_id`` and the column ``name`` as ``label``, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~label_is_held_out())
    return labels.select("doc_id", F.col(name).alias("label"))


def fit_default_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity dictionaries on the dataset's documents and training labels."""
    return fit_toxicity_model(
        read_table(spark, data_dir, "documents"),
        read_training_labels(spark, data_dir, "toxic"),
    )


def build_default_mix(docs: DataFrame) -> MixResult:
    """Mix sources with round-robin weights 5, 2, 1, a word budget equal to the corpus size and at most three epochs."""
    return mix_sources(
        docs, weight_round_robin(SOURCE_WEIGHTS), budget_share=1.0, max_epochs=3
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, and the prediction at a threshold of 0.3."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(
        docs,
        fit_quality_model(docs, read_training_labels(spark, data_dir, "quality")),
        threshold=0.3,
    )
    return scored.select(
        "doc_id", label_is_held_out().alias("held_out"), "score", "predicted"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 200-byte substrings, and hash the remaining bytes."""
    spans = F.col("removed_spans")
    return mark_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.aggregate(
            spans,
            F.lit(0).cast("long"),
            lambda acc, span: acc + span["stop"] - span["start"],
        ).alias("n_removed"),
        F.size(spans).cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram language model trained on six sevenths of the documents."""
    return score_with_language_model(
        read_table(spark, data_dir, "documents"), held_out=in_fold(2, 7)
    )


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, and whether they decode back to the original text."""
    return encode_pieces(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per document, its source's target size and the number of words that the default mix samples from it."""
    return build_default_mix(read_table(spark, data_dir, "documents")).shares


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shuffled sequences of 2,048 token ids to a new work directory, and read them back."""
    path = work_folder(spark, "shards")
    write_token_shards(read_table(spark, data_dir, "documents"), path)
    return read_token_shards(spark, path)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every twentieth embedding by inner product, after quantizing in steps of 1/64."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"), scale=64)
    return top_k_by_inner_product(vectors, is_query=F.col("vec_id") % 20 == 0, k=20)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and near-duplicate count, at a Jaccard threshold of 0.8 on five-word shingles."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic, and the prediction at a threshold of 0.5."""
    scored = score_toxicity(
        read_table(spark, data_dir, "documents"),
        fit_default_toxicity_model(spark, data_dir),
    )
    return scored.select(
        "doc_id", label_is_held_out().alias("held_out"), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and filter result, using documents labelled good as the trusted set."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    with ScratchSpace(spark) as scratch:
        positive_labels = (
            read_training_labels(spark, data_dir, "quality")
            .filter("label = 1")
            .distinct()
        )
        labelled_docs = docs.join(
            broadcast_if_small(store(positive_labels, scratch)), "doc_id", "left"
        )
        model = fit_likelihood_ratio(labelled_docs, trusted=F.col("label").isNotNull())
    return apply_quality_rules(docs, model)
