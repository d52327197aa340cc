import math

import numpy as np
import pytest

from loadloom.operators import quantiles
from loadloom.operators.quantiles import approximate_quantiles, exact_quantiles
from loadloom.sources.tables import from_records

PROBABILITIES = [0, 0.25, 0.5, 0.75, 0.999, 1]
RNG = np.random.default_rng(1)

SAMPLES = {
    "single value": [4.0],
    "two values": [1.0, 2.0],
    "both signs": RNG.normal(size=5001),
    "one value dominates": np.r_[np.full(4000, 2.5), RNG.normal(2.5, 1, 3000)],
    "all magnitudes": RNG.choice([-1, 1], 3000) * 10.0 ** RNG.uniform(-320, 308, 3000),
    "adjacent doubles": 1e9 + np.arange(20_000) * np.spacing(1e9),
    "signed zeros": [-0.0, 0.0, 0.0, -1.0, 5e-324],
}


def column_of(spark, values):
    return from_records(
        spark, [{"x": value} for value in values], {"x": "double"}
    ).repartition(5)


@pytest.mark.parametrize("values", SAMPLES.values(), ids=SAMPLES)
def test_exact_quantiles_match_numpy(spark, values):
    actual = exact_quantiles(column_of(spark, values), ["x"], PROBABILITIES)["x"]
    assert actual == pytest.approx(np.quantile(values, PROBABILITIES), rel=1e-15, abs=0)


def test_exact_quantiles_converge_over_multiple_refinement_passes(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "CELLS_PER_REFINEMENT", 3)
    values = 1 + RNG.random(2001) / 1000
    assert exact_quantiles(column_of(spark, values), ["x"], [0.5]) == {
        "x": [np.median(values)]
    }


def test_exact_quantiles_include_infinities_and_ignore_null_and_nan(spark):
    df = column_of(spark, [-math.inf, 1.0, 3.0, math.inf, math.inf, None, math.nan])
    assert exact_quantiles(df, ["x"], [0, 0.5, 0.9]) == {
        "x": [-math.inf, 3.0, math.inf]
    }


@pytest.mark.parametrize("method", [exact_quantiles, approximate_quantiles])
def test_quantiles_of_all_null_column_are_none(spark, method):
    df = from_records(spark, [{"y": 2.0}], {"x": "double", "y": "double"})
    assert method(df, ["x", "y"], [0.5]) == {"x": [None], "y": [2.0]}


def test_approximate_quantiles_have_bounded_rank_error(spark):
    df = spark.range(400_000, numPartitions=40).selectExpr(
        "double(id * 7919 % 400000) AS x"
    )
    actual = approximate_quantiles(df, ["x"], quantiles.QUARTILES)["x"]
    assert actual == pytest.approx([100_000, 200_000, 300_000], abs=400)
