"""Joins that neither broadcast blindly nor send a hot key to a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from loadloom.operators.projection import make_unique_column_name
from loadloom.sources.scratch import materialize

BROADCAST_LIMIT_BYTES = 64 << 20
ROW_OVERHEAD_BYTES = 96
SALTS = 256
MAX_HOT_KEYS = 1000


def fits_broadcast(table: DataFrame) -> bool:
    """Whether a table, measured now, is small enough to send to every executor."""
    size = (
        table.agg(
            F.sum(octet_length(struct("*").cast("string")) + ROW_OVERHEAD_BYTES)
        ).first()[0]
        or 0
    )
    return size <= BROADCAST_LIMIT_BYTES


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """An inner, left or left anti shuffle join in which no key of ``rows`` overloads a task.

    The keys are counted first. The rows of the :data:`MAX_HOT_KEYS` most frequent are dealt over
    :data:`SALTS` tasks by their ``spread_by`` column, and only their lookup rows are copied. Any
    other key holds at most a thousandth of the rows.
    """
    key_hash = xxhash64(*keys)
    frequent = (
        rows.groupBy(key_hash.alias("key_hash")).count().filter(col("count") > SALTS)
    )
    hot = [
        row.key_hash
        for row in frequent.orderBy(desc("count")).limit(MAX_HOT_KEYS).collect()
    ]
    if not hot:
        return rows.join(lookup, list(keys), how)
    salts = when(key_hash.isin(hot), SALTS).otherwise(1)
    salt = make_unique_column_name("salt", rows, lookup)
    salted = rows.withColumn(salt, pmod(F.hash(spread_by), salts))
    copies = lookup.withColumn(salt, explode(sequence(lit(0), salts - 1)))
    return salted.join(copies, [*keys, salt], how).drop(salt)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` with a far smaller ``lookup`` table, as an inner, left or left anti join.

    The lookup is measured first and broadcast if it is small. Beyond the limit this is a
    :func:`salted_join`. Leave ``spread_by`` out only where no key can be hot.
    """
    lookup = materialize(lookup)
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(keys), how)
    if spread_by is None:
        return rows.join(lookup, list(keys), how)
    return salted_join(rows, lookup, keys, spread_by, how)
