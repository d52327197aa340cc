"""Build a training mix from raw documents: filter, deduplicate, decontaminate, sanitise and mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the
directory containing the ``labels`` and ``benchmark`` tables. All stages except the last preserve the input columns.
Extra columns of any name pass through, texts are never truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from loadloom.llm import (
    decontamination,
    mixing,
    quality,
    queries,
    sanitisation,
    simhash,
)
from loadloom.session import build_session
from loadloom.sources import files
from loadloom.sources.scratch import new_scratch_path
from loadloom.sources.tables import load_table, write_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Null text is scored as empty text, duplicate rows get the same score, and a score of exactly 0.5 passes.
    """
    return quality.filter_by_quality_score(
        docs, queries.train_quality_model(spark, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash group.

    Null texts and texts without words form one group. Identical rows are deduplicated unless their id is null.
    """
    return simhash.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove benchmark passages from the texts and drop documents that are mostly contaminated.

    A document that loses exactly half its words is kept. Null, empty and duplicate rows with no match are unchanged.
    """
    return decontamination.remove_contamination(
        docs, load_table(spark, sf_dir, "benchmark")
    )


def sanitise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal identifiers and the terms that reveal them.

    All rows are kept, including duplicates. Null text and text without identifiers are unchanged.
    """
    return sanitisation.sanitise(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share; ``copy_no`` distinguishes copies of a document.

    The null source sorts last, a text without words appears once if its source is used, and duplicates sample alike.
    """
    return queries.build_standard_mix(mixing.document_sizes(docs)).apply(docs)


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("personal_data", sanitise),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the folder's ``documents`` through all stages, each written as Parquet under ``spark.checkpoint.dir``."""
    docs = load_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), files.join(scratch_dir, name))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder that holds documents, labels and benchmark"
    )
    parser.add_argument("output", help="where to write the mix as Parquet")
    options = parser.parse_args()
    write_table(run(build_session("corpus pipeline"), options.data_dir), options.output)
