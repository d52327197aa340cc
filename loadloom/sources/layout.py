"""Storage layout for a project's tables, models and reports."""

from dataclasses import dataclass, fields

from pyspark.sql import SparkSession

from loadloom.sources import files
from loadloom.sources.scratch import new_scratch_path


@dataclass(frozen=True)
class Layout:
    """Storage locations used by multi-stage jobs. The defaults are relative to a project root."""

    ingest: str = "ingest"
    quarantine: str = "quarantine"
    clean: str = "clean"
    sessions: str = "sessions"
    hourly: str = "hourly"
    features: str = "features"
    published: str = "published"
    models: str = "models"
    reports: str = "reports"
    registry: str = "registry.json"
    run_log: str = "runs"
    checkpoints: str = "checkpoints"

    @classmethod
    def under(cls, root: str, **overrides: str) -> "Layout":
        """Build the default layout under ``root``, with ``overrides`` replacing individual locations."""
        return cls(
            **{field.name: files.join(root, field.default) for field in fields(cls)}
            | overrides
        )

    @classmethod
    def fresh(cls, spark: SparkSession, **overrides: str) -> "Layout":
        """Build a layout for a new, empty project in the cluster's shared scratch folder."""
        return cls.under(new_scratch_path(spark, "project"), **overrides)
