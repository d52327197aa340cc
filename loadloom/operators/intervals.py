"""Prediction intervals, calibrated on earlier residuals and evaluated on later ones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from loadloom.functions.clock import timestamp_literal
from loadloom.operators.quantiles import exact_quantiles
from loadloom.sources.scratch import cached
from loadloom.sources.tables import from_records

COVERAGE_LEVELS = (0.5, 0.8, 0.95)
COVERAGE_TYPES = {
    "level": "double",
    "lower_offset": "double",
    "upper_offset": "double",
    "n_tested": "bigint",
    "coverage": "double",
}


def compute_interval_coverage(
    residuals: DataFrame, time_column: str, levels: Sequence[float] = COVERAGE_LEVELS
) -> DataFrame:
    """Compute the prediction interval (as offsets to a forecast) and its empirical coverage for each nominal ``level``.

    The offsets are the exact central quantiles of ``residual`` up to the midpoint of the time range. ``coverage`` is
    the fraction of the ``n_tested`` later rows within the interval, bounds inclusive, or null if there are none.
    Coverage well below the nominal level indicates that the errors have drifted. Rows with a null time are ignored.
    """
    time, residual = col("time"), col("residual")
    with cached(
        residuals.select(col(time_column).alias("time"), residual).dropna()
    ) as df:
        min_time, max_time = df.agg(F.min(time), F.max(time)).first()
        is_calibration = time <= timestamp_literal(
            min_time and min_time + (max_time - min_time) // 2
        )
        probabilities = [(1 + sign * level) / 2 for level in levels for sign in (-1, 1)]
        bounds = exact_quantiles(
            df.filter(is_calibration), ["residual"], probabilities
        )["residual"]
        intervals = list(zip(bounds[::2], bounds[1::2]))
        coverage_exprs = (
            avg(residual.between(lit(low), lit(high)).cast("int"))
            for low, high in intervals
        )
        n_tested, *coverages = (
            df.filter(~is_calibration).agg(count("*"), *coverage_exprs).first()
        )
    results = (
        (level, *offsets, n_tested, coverage)
        for level, offsets, coverage in zip(levels, intervals, coverages)
    )
    return from_records(
        residuals.sparkSession,
        (dict(zip(COVERAGE_TYPES, row)) for row in results),
        COVERAGE_TYPES,
    )
