"""Model scoring for feature tables. Scoring is a projection, so it never shuffles."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, lit, posexplode_outer, struct

from loadloom.models.model import MAX_SQL_NODES, DemandModel, NamedModel
from loadloom.schema import PREDICTION, quoted, require_columns


def score(df: DataFrame, named_model: NamedModel) -> DataFrame:
    """Add ``model_name`` and the prediction to the input columns. Raises if a feature column is missing."""
    require_columns(df, named_model.model.features)
    return df.withColumns(
        {
            "model_name": lit(named_model.name).cast("string"),
            PREDICTION: named_model.model.prediction(),
        }
    )


def score_with_selected_model(
    df: DataFrame, models: Mapping[str, DemandModel], model_column: str
) -> DataFrame:
    """Score each row with the model named in its ``model_column``.

    Scoring uses an Arrow UDF because a single SQL expression for all models would be too large.
    """
    features = sorted({name for model in models.values() for name in model.features})
    require_columns(df, features)
    scorers = {name: model.batch_scorer() for name, model in models.items()}

    @arrow_udf("double")
    def predict(model_names: pa.Array, instances: pa.Array) -> pa.Array:
        predictions = pa.nulls(len(model_names), pa.float64())
        for name in model_names.unique().drop_null().to_pylist():
            mask = pc.equal(model_names, name)
            predictions = pc.replace_with_mask(
                predictions, mask, scorers[name](instances.filter(mask))
            )
        return predictions

    return df.withColumn(
        PREDICTION, predict(model_column, struct(*map(quoted, features)))
    )


def stack_predictions(
    df: DataFrame, models: Sequence[DemandModel], *passthrough_columns: str
) -> DataFrame:
    """Return ``passthrough_columns``, the model index ``model_no`` and the prediction for each row and model.

    Falls back to an Arrow UDF if the combined SQL expression would be too large.
    """
    features = sorted({name for model in models for name in model.features})
    require_columns(df, features)
    if (
        sum(model.n_nodes + 10 * len(model.features) for model in models)
        <= MAX_SQL_NODES
    ):
        predictions = array(*(model.prediction() for model in models))
    else:
        scorers = [model.batch_scorer() for model in models]

        @arrow_udf("array<double>")
        def predict(instances: pa.Array) -> pa.Array:
            matrix = np.column_stack(
                [scorer(instances).to_numpy(zero_copy_only=False) for scorer in scorers]
            )
            offsets = np.arange(0, matrix.size + 1, len(scorers))
            return pa.ListArray.from_arrays(
                offsets, pa.array(matrix.ravel(), from_pandas=True)
            )

        predictions = predict(struct(*map(quoted, features)))
    scored_df = df.select(*passthrough_columns, predictions.alias("predictions"))
    return scored_df.select(
        *passthrough_columns,
        posexplode_outer("predictions").alias("model_no", PREDICTION),
    )


def forecast_column(family: str) -> str:
    """Return the name of a model family's forecast column in wide-format output."""
    return f"{family}_kwh"


def with_family_forecasts(
    df: DataFrame, models: Mapping[str, DemandModel | None]
) -> DataFrame:
    """Add one forecast column per model family, null if the family has no model.

    All models are scored in one projection rather than joined, so duplicate keys cause no fan-out.
    """
    return df.withColumns(
        {
            forecast_column(family): (
                model.prediction() if model else lit(None).cast("double")
            )
            for family, model in models.items()
        }
    )
