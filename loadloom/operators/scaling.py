"""Feature standardisation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, stddev_pop

from loadloom.operators.splits import get_train_rows
from loadloom.schema import FEATURES

# A feature is treated as constant if its standard deviation is below this fraction of its magnitude.
# Such variation is only floating-point error, e.g. between the sines of 60 and 120 degrees.
ZERO_STDDEV_TOLERANCE = 1e-12


def standardize(split_df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Centre and scale the features using statistics from the training rows only.

    Scaling uses the population standard deviation. Constant features are centred but not scaled.
    """
    train_stats = (
        get_train_rows(split_df)
        .agg(*(array(avg(name), stddev_pop(name)) for name in features))
        .first()
    )
    scaled_columns = {}
    for name, (mean, stddev) in zip(features, train_stats):
        has_variance = stddev > ZERO_STDDEV_TOLERANCE * max(abs(mean), 1)
        scaled_columns[name] = (col(name) - mean) / (stddev if has_variance else 1.0)
    return split_df.withColumns(scaled_columns)
