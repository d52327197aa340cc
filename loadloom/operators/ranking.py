"""Row numbering over a whole table or a large group without shuffling it to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, spark_partition_id, struct

from loadloom.operators.joins import lookup_join
from loadloom.sources.scratch import materialize


def with_row_number(
    df: DataFrame,
    name: str,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number, ordered by ``order_by`` and partitioned by ``within``.

    Rows are range-partitioned and numbered within each partition. Partition offsets are computed
    from the row counts alone, which take one row per partition and group.
    """
    group_key = struct(lit(True).alias("_all"), *within)
    partitioned_df = materialize(
        df.repartitionByRange(*within, *order_by).withColumns(
            {"_group": group_key, "_range": spark_partition_id()}
        )
    )
    cumulative_window = Window.partitionBy("_group").orderBy("_range")
    offsets_df = (
        partitioned_df.groupBy("_group", "_range")
        .count()
        .select(
            "_group",
            "_range",
            (F.sum("count").over(cumulative_window) - col("count")).alias(
                "_rows_before"
            ),
        )
    )
    local_row_number = row_number().over(
        Window.partitionBy("_group", "_range").orderBy(*order_by)
    )
    joined_df = lookup_join(partitioned_df, offsets_df, ["_group", "_range"])
    return joined_df.select(
        *df.columns, (col("_rows_before") + local_row_number).alias(name)
    )
