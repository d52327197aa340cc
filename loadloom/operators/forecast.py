"""Single-step and recursive multi-step demand forecasts.

Each series is aggregated to one state row holding the history its features need: the last week of
totals and the means of the upcoming hour-of-week slots. Forecasting is then a projection of that row.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    element_at,
    expr,
    inline,
    lit,
    pmod,
    reverse,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
    timestamp_add,
    transform,
    when,
)

from loadloom.functions.clock import (
    calendar_features,
    floor_to_hour,
    hour_of_week,
    timestamp_literal,
)
from loadloom.models.model import DemandModel
from loadloom.operators.demand import aggregate_hourly_demand, filter_valid_series_keys
from loadloom.operators.features import DAY_ROWS, LAGS, MEAN_WINDOWS, WEEK_ROWS
from loadloom.operators.projection import with_column_once
from loadloom.schema import FEATURES, LABEL, PREDICTION


def forecast_next_hour(
    sessions: DataFrame, keys: Sequence[str], model: DemandModel
) -> DataFrame:
    """Return each series' feature vector and prediction for the next hour."""
    state = _build_series_state(sessions, keys, horizon=1)
    with_features = with_column_once(
        state, "instance", struct(*_features_at_step(lit(1), col("totals")))
    )
    vectors = with_features.select(
        *keys, _target_hour(lit(1)).alias("target_hour"), "instance.*"
    )
    return vectors.withColumn(PREDICTION, model.prediction())


def forecast_hours_ahead(
    sessions: DataFrame,
    keys: Sequence[str],
    model: DemandModel,
    horizon: int = DAY_ROWS,
) -> DataFrame:
    """Forecast ``horizon`` hours recursively, feeding each prediction back in as the latest total.

    Session count and mean energy are held at their last observed values. The horizon is at most a
    week, so no prediction affects the slot mean of a later step.
    """
    if not 1 <= horizon <= WEEK_ROWS:
        raise ValueError(
            f"The horizon must be between 1 and {WEEK_ROWS} hours; got {horizon}"
        )

    def prepend_prediction(totals: Column, step: Column) -> Column:
        return concat(
            model.predictions(array(struct(*_features_at_step(step, totals)))), totals
        )

    def build_known_features(step: Column) -> Column:
        return struct(
            *(
                value.alias(name)
                for name, value in _non_recursive_features(step).items()
            )
        )

    state = _build_series_state(sessions, keys, horizon)
    steps = sequence(lit(1), lit(horizon))
    if model.runs_as_sql:
        state = state.withColumn(
            "totals",
            aggregate(steps, col("totals").cast("array<double>"), prepend_prediction),
        )
    else:
        state = state.withColumn(
            "totals",
            _make_batch_forecast_udf(model, horizon)(
                "totals", transform(steps, build_known_features)
            ),
        )
    step = col("step")
    forecasts = arrays_zip(
        steps.alias("step"), reverse(F.slice("totals", 1, horizon)).alias(PREDICTION)
    )
    return state.select(*keys, "latest_hour", inline(forecasts)).select(
        *keys,
        step.cast("bigint").alias("step"),
        _target_hour(step).alias("target_hour"),
        PREDICTION,
    )


def _build_series_state(
    sessions: DataFrame, keys: Sequence[str], horizon: int
) -> DataFrame:
    """Build one state row per series that has a week of rows and a non-null ``avg_kwh`` in its latest row.

    ``latest_hour`` is computed over the whole table, so all series are forecast for the same hours.
    ``totals`` is ordered newest first, and ``slot_means`` has one entry per step.
    """
    latest_hour = floor_to_hour(
        timestamp_literal(
            filter_valid_series_keys(sessions, keys)
            .agg(F.max("start_plugin"))
            .first()[0]
        )
    )
    hourly = aggregate_hourly_demand(sessions, keys).withColumns(
        {
            "age": row_number().over(Window.partitionBy(*keys).orderBy(desc("hour"))),
            "step": pmod(
                hour_of_week(col("hour")) - hour_of_week(latest_hour) - 1, WEEK_ROWS
            )
            + 1,
        }
    )
    is_recent = col("age") <= WEEK_ROWS
    recent_rows = collect_list(
        when(is_recent, struct("age", LABEL, "n_sessions", "avg_kwh"))
    )
    slot_means = (
        expr(f"avg({LABEL}) FILTER (WHERE step = {step})")
        for step in range(1, horizon + 1)
    )
    series = (
        hourly.where(is_recent | (col("step") <= horizon))
        .groupBy(*keys)
        .agg(
            sort_array(recent_rows).alias("recent"),
            array(*slot_means).alias("slot_means"),
        )
    )
    latest_row = col("recent")[0]
    return series.where(
        (F.size("recent") == WEEK_ROWS) & latest_row["avg_kwh"].isNotNull()
    ).select(
        *keys,
        latest_hour.alias("latest_hour"),
        latest_row["n_sessions"].alias("n_sessions"),
        latest_row["avg_kwh"].alias("avg_kwh"),
        col("recent")[LABEL].alias("totals"),
        "slot_means",
    )


def _target_hour(step: Column) -> Column:
    return timestamp_add("HOUR", step, col("latest_hour"))


def _non_recursive_features(step: Column) -> dict[str, Column]:
    """Return the features that do not depend on earlier predictions. The slot mean is null for an unseen slot."""
    return {
        "n_sessions_lag1": col("n_sessions").cast("double"),
        "avg_kwh_lag1": col("avg_kwh"),
        **calendar_features(_target_hour(step)),
        "hour_dow_mean": element_at("slot_means", step),
    }


def _features_at_step(step: Column, totals: Column) -> list[Column]:
    features = {
        **_non_recursive_features(step),
        **{f"lag_{lag}": totals[lag - 1] for lag in LAGS},
        "diff_lag1": totals[0] - totals[1],
        **{
            f"roll_mean_{size}h": _array_sum(F.slice(totals, 1, size)) / size
            for size in MEAN_WINDOWS
        },
        "roll_std_24h": _array_stddev_samp(F.slice(totals, 1, DAY_ROWS), DAY_ROWS),
    }
    features["hour_dow_mean"] = coalesce(
        features["hour_dow_mean"], features[f"roll_mean_{WEEK_ROWS}h"]
    )
    return [features[name].alias(name) for name in FEATURES]


def _make_batch_forecast_udf(model: DemandModel, horizon: int) -> Callable[..., Column]:
    """Build an Arrow UDF that forecasts all steps in one pass, for models too large for a higher-order function."""
    predict = model.batch_scorer()

    @arrow_udf("array<double>")
    def forecast_batch(recent_totals: pa.Array, known_features: pa.Array) -> pa.Array:
        totals = (
            recent_totals.flatten().to_numpy().reshape(len(recent_totals), WEEK_ROWS)
        )
        for step in range(horizon):
            step_features = pc.list_element(known_features, step)
            features = {
                **dict(zip(step_features.type.names, step_features.flatten())),
                **{f"lag_{lag}": totals[:, lag - 1] for lag in LAGS},
                "diff_lag1": totals[:, 0] - totals[:, 1],
                **{
                    f"roll_mean_{size}h": totals[:, :size].mean(axis=1)
                    for size in MEAN_WINDOWS
                },
                "roll_std_24h": totals[:, :DAY_ROWS].std(axis=1, ddof=1),
            }
            features["hour_dow_mean"] = pc.coalesce(
                features["hour_dow_mean"], features[f"roll_mean_{WEEK_ROWS}h"]
            )
            predictions = predict(pa.record_batch(features).to_struct_array())
            totals = np.column_stack(
                [predictions.to_numpy(zero_copy_only=False), totals]
            )
        return pa.array(totals.tolist(), pa.list_(pa.float64()), from_pandas=True)

    return forecast_batch


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _array_stddev_samp(values: Column, count: int) -> Column:
    def stddev_from_sum(total: Column) -> Column:
        return sqrt(
            _array_sum(transform(values, lambda x: (x - total / count) ** 2))
            / (count - 1)
        )

    return aggregate(values, lit(0.0), lambda acc, x: acc + x, stddev_from_sum)
