"""Spark session setup for the CLI and the tests."""

import logging
from collections.abc import Mapping

from pyspark.sql import SparkSession

logger = logging.getLogger(__name__)

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a call site for every Column costs more than planning a wide query does.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def build_session(
    app_name: str = "loadloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. The library works on any session; these settings only tune it."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if spark._jvm.System.getProperty("sun.jnu.encoding") != "UTF-8":
        logger.warning(
            "Spark will skip local files with non-ASCII names; start it with LC_ALL=C.UTF-8"
        )
    return spark
