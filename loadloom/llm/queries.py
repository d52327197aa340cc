"""Queries that run each corpus operator with production settings on a full table from a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from loadloom.llm import mixing
from loadloom.llm.additive_model import AdditiveModel
from loadloom.llm.decontamination import find_contamination
from loadloom.llm.documents import in_fold
from loadloom.llm.embedding_forest import find_near_duplicate_vectors
from loadloom.llm.identifiers import IDENTIFIER_TYPES
from loadloom.llm.language_model import score_documents
from loadloom.llm.licences import scan_licences
from loadloom.llm.quality import fit_quality_model, score_quality
from loadloom.llm.sanitisation import find_personal_data
from loadloom.llm.simhash import find_near_duplicate_groups
from loadloom.llm.token_counts import count_tokens
from loadloom.sources.tables import load_table

QUALITY_TEST_FOLD = {"fold": 1, "folds": 3}
LANGUAGE_MODEL_TEST_FOLD = {"fold": 0, "folds": 10}
SOURCE_WEIGHTS = (3, 1, 2)
DEFAULT_MIX_CONFIG = mixing.MixConfig(budget=1.5, max_copies=2)


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "documents")


def _format_spans(spans: Column) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")


def _count_spans_of_kind(spans: Column, kind: str) -> Column:
    return size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def train_quality_model(spark: SparkSession, data_dir: str) -> AdditiveModel:
    """Train the quality classifier on the labels in ``data_dir``, holding out a third for testing."""
    labels = load_table(spark, data_dir, "labels").filter(~in_fold(**QUALITY_TEST_FOLD))
    return fit_quality_model(_load_documents(spark, data_dir), labels)


def build_standard_mix(sizes: DataFrame) -> mixing.Mix:
    """Build the mix for :data:`DEFAULT_MIX_CONFIG`, assigning :data:`SOURCE_WEIGHTS` to sources round-robin."""
    return mixing.Mix.solve(
        sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS), DEFAULT_MIX_CONFIG
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and subword tokens in each document."""
    return count_tokens(_load_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    scored = score_quality(
        _load_documents(spark, data_dir), train_quality_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", in_fold(**QUALITY_TEST_FOLD).alias("held_out"), "score", "predicted"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under word-count and attention models trained on 90% of the corpus."""
    return score_documents(
        _load_documents(spark, data_dir), held_out=in_fold(**LANGUAGE_MODEL_TEST_FOLD)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to the standard mix, with its source's size and target."""
    sizes = mixing.document_sizes(_load_documents(spark, data_dir))
    sampled_words = (col("copies") * col("size")).alias("taken")
    copies = build_standard_mix(sizes).copies(sizes)
    return copies.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts by kind, identifier span digest, and identifier and term spans."""
    spans = col("spans")
    return find_personal_data(_load_documents(spark, data_dir)).select(
        "doc_id",
        *(
            _count_spans_of_kind(spans, kind.name).alias(f"n_{kind.name}")
            for kind in IDENTIFIER_TYPES
        ),
        sha2(
            _format_spans(
                F.filter(spans, lambda span: span["rank"] < len(IDENTIFIER_TYPES))
            ),
            256,
        ).alias("base_sha256"),
        _format_spans(spans).alias("spans"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(_load_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licences, comma-separated, and the most restrictive of their terms."""
    return scan_licences(_load_documents(spark, data_dir)).withColumn(
        "licences", array_join("licences", ",")
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count, its group, and whether it is kept as the group's representative."""
    return find_near_duplicate_vectors(load_table(spark, data_dir, "embeddings"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark passages, and a digest of the matched item ids."""
    return find_contamination(
        _load_documents(spark, data_dir), load_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )
