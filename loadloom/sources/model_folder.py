"""Save and load models in the model folder, a Parquet dataset with one row per model.

Each model is saved separately as ``<family>_model_<yyyyMMdd_HHmm>.bin``. The row also stores that
name and the save time, so the folder can be compacted into one file without affecting reads.
"""

import logging
from collections.abc import Collection, Sequence
from datetime import datetime
from functools import reduce
from itertools import chain, count
from operator import or_
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from loadloom.errors import ModelNotFoundError
from loadloom.models.model import DemandModel, NamedModel
from loadloom.models.tree import Tree
from loadloom.schema import FEATURES, to_ddl
from loadloom.sources import files
from loadloom.sources.tables import from_records, write_table

logger = logging.getLogger(__name__)

SUFFIX = ".bin"

_NODE_TYPE = "struct<feature: int, threshold: double, left_node: int, right_node: int, leaf_value: double>"
MODEL_TYPES = {
    "file_name": "string",
    "modified_at": "timestamp_ntz",
    "intercept": "double",
    "weights": "array<double>",
    "trees": f"array<array<{_NODE_TYPE}>>",
    "features": "array<string>",
}


def save_model(
    spark: SparkSession,
    model: DemandModel,
    family: str,
    folder: str,
    saved_at: datetime,
    replace: bool = False,
) -> NamedModel:
    """Save a model and its feature order under a versioned name.

    Unless ``replace`` is set, later models saved in the same minute get the suffix ``_2``, ``_3`` and
    so on, so a model referenced by a report or the registry is never overwritten.
    """
    stem = f"{family}_model_{saved_at:%Y%m%d_%H%M}"
    candidates = chain([stem], (f"{stem}_{number}" for number in count(2)))
    name = next(
        name
        for name in candidates
        if replace or not files.exists(spark, files.join(folder, name + SUFFIX))
    )
    record = {
        "file_name": name + SUFFIX,
        "modified_at": saved_at,
        "intercept": model.intercept,
        "weights": list(model.weights),
        "trees": [tree.to_nodes() for tree in model.trees],
        "features": list(model.features),
    }
    path = files.join(folder, name + SUFFIX)
    write_table(from_records(spark, [record], MODEL_TYPES), path)
    return NamedModel(name, path, model)


def read_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Read all saved models, one per row."""
    return spark.read.schema(to_ddl(MODEL_TYPES)).parquet(
        folder, recursiveFileLookup=True
    )


def load_models(
    spark: SparkSession, folder: str, file_names: Collection[str]
) -> dict[str, DemandModel]:
    """Load models by file name. Models saved without a feature order default to ``FEATURES``."""
    rows = (
        read_catalog(spark, folder)
        .filter(col("file_name").isin(*file_names))
        .toArrow()
        .to_pylist()
    )
    models = {
        row["file_name"]: DemandModel(
            row["intercept"],
            row["weights"],
            list(map(Tree.from_nodes, row["trees"])),
            row["features"] or FEATURES,
        )
        for row in sorted(rows, key=lambda row: row["modified_at"])
    }
    if missing := [name for name in file_names if name not in models]:
        raise ModelNotFoundError(f"{folder} holds no model {missing[0]}")
    return models


def load_latest_models(
    spark: SparkSession, folder: str, families: Sequence[str]
) -> dict[str, NamedModel]:
    """Load the most recently saved model of each family. Families with no model are skipped with a warning."""
    name_col = col("file_name")
    latest_file_exprs = (
        F.max(
            when(
                name_col.startswith(f"{family}_model_"), struct("modified_at", name_col)
            )
        )["file_name"].alias(family)
        for family in families
    )
    latest_files = (
        read_catalog(spark, folder)
        .filter(name_col.endswith(SUFFIX))
        .agg(*latest_file_exprs)
        .first()
        .asDict()
    )
    for family in families:
        if latest_files[family] is None:
            logger.warning("%s holds no model of family %s", folder, family)
    available_files = {
        family: file_name for family, file_name in latest_files.items() if file_name
    }
    return dict(
        zip(
            available_files,
            load_named_models(spark, folder, list(available_files.values())),
        )
    )


def load_named_models(
    spark: SparkSession, folder: str, file_names: Sequence[str]
) -> list[NamedModel]:
    """Load models in the order of ``file_names``, naming each after its file stem."""
    models = load_models(spark, folder, file_names)
    return [
        NamedModel(PurePosixPath(name).stem, files.join(folder, name), models[name])
        for name in file_names
    ]


def find_existing_models(
    spark: SparkSession, folder: str, file_names: Collection[str]
) -> list[str]:
    """Return the sorted subset of ``file_names`` that exist in the model catalog."""
    existing_df = (
        read_catalog(spark, folder)
        .select("file_name")
        .filter(col("file_name").isin(*file_names))
        .distinct()
    )
    return sorted(name for (name,) in existing_df.collect())


def get_model_save_times(
    spark: SparkSession, folder: str, families: Sequence[str]
) -> dict[str, datetime]:
    """Return the save time of each model in the given families, keyed by file name, oldest first."""
    name_col = col("file_name")
    family_filter = reduce(
        or_, (name_col.startswith(f"{family}_model_") for family in families)
    )
    rows = (
        read_catalog(spark, folder)
        .filter(family_filter & name_col.endswith(SUFFIX))
        .select("modified_at", name_col)
        .collect()
    )
    return {file_name: saved_at for saved_at, file_name in sorted(rows)}
