"""A Parquet table partitioned by period, with atomic, crash-safe partition updates.

Overwriting a partition in place loses its rows if the job fails between the delete and the rename.
To avoid this, each period has two folders, ``period=<label>/copy=0`` and ``copy=1``. An update overwrites
the inactive copies and then atomically points the ``_current.json`` manifest at them. Always read the
table through this class. Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from loadloom.schema import to_ddl
from loadloom.sources import files
from loadloom.sources.scratch import cached
from loadloom.sources.tables import from_records, replace_partitions


@dataclass(frozen=True, eq=False)
class PeriodTable:
    """A table partitioned by the ``period`` expression, e.g. by month. Partition values must be plain folder names."""

    spark: SparkSession
    location: str
    types: Mapping[str, str]
    period: Column

    def read(self, periods: Collection[str] | None = None) -> DataFrame:
        """Read the current rows of the given periods, or all by default. A table that was never written is empty."""
        folders = [
            files.join(self.location, f"period={period}", f"copy={entry['copy']}")
            for period, entry in self._current().items()
            if entry["has_rows"] and (periods is None or period in periods)
        ]
        if not folders:
            return from_records(self.spark, [], self.types)
        return self.spark.read.schema(to_ddl(self.types)).parquet(*folders)

    def versions(self) -> dict[str, Any]:
        """Return the version of each period ever written. It changes whenever the period is overwritten."""
        return {period: entry["version"] for period, entry in self._current().items()}

    def periods_of(self, df: DataFrame) -> set[str]:
        """Return the distinct periods in ``df``. Safe to collect, since the number of calendar periods is bounded."""
        return {period for (period,) in df.select(self.period).distinct().collect()}

    def replace(
        self,
        df: DataFrame,
        periods: Collection[str],
        versions: Mapping[str, Any] | None = None,
    ) -> None:
        """Overwrite ``periods`` with ``df``. Every row must belong to one of those periods.

        A derived table can pass its upstream table's ``versions`` to detect later
        which of its periods are stale.
        """
        if not periods:
            return
        manifest = self._current()
        inactive_copies = {
            period: 1 - manifest[period]["copy"] if period in manifest else 0
            for period in periods
        }
        in_second_copy = col("period").isin(
            [period for period, copy in inactive_copies.items() if copy]
        )
        output_df = df.select(*self.types, self.period.alias("period")).withColumn(
            "copy", in_second_copy.cast("int")
        )
        files_before = {
            period: self._files(period, copy)
            for period, copy in inactive_copies.items()
        }
        replace_partitions(output_df, self.location, "period", "copy")
        for period, copy in inactive_copies.items():
            manifest[period] = {
                "copy": copy,
                # Partitions with no new rows are not overwritten, so unchanged files mean the period is empty.
                "has_rows": self._files(period, copy) != files_before[period],
                "version": versions[period] if versions else uuid.uuid4().hex,
            }
        files.write_text(
            self.spark, self._pointer, json.dumps(manifest, indent=2, sort_keys=True)
        )

    def upsert(self, updates_df: DataFrame, keys: Sequence[str]) -> None:
        """Insert rows and replace those with the same non-null ``keys``, which must determine the period."""
        with cached(updates_df):
            periods = self.periods_of(updates_df)
            self.replace(
                self.read(periods)
                .join(updates_df, list(keys), "left_anti")
                .unionByName(updates_df),
                periods,
            )

    @property
    def _pointer(self) -> str:
        return files.join(self.location, "_current.json")

    def _current(self) -> dict[str, dict]:
        return (
            json.loads(files.read_text(self.spark, self._pointer))
            if files.exists(self.spark, self._pointer)
            else {}
        )

    def _files(self, period: str, copy: int) -> list[str]:
        folder = files.join(self.location, f"period={period}", f"copy={copy}")
        return (
            files.list_children(self.spark, folder)
            if files.exists(self.spark, folder)
            else []
        )
