"""The four model families, keyed by the short names used in model files and reports."""

from collections.abc import Callable, Hashable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from loadloom.models import boosting, least_squares, mllib
from loadloom.models.model import DemandModel
from loadloom.schema import FEATURES, LABEL, require_columns

_LEARNERS: dict[str, Callable[..., DemandModel]] = {
    "lr": least_squares.fit,
    "dt": mllib.fit_tree,
    "xgb": partial(boosting.fit, trees=100, learning_rate=0.3),
    "lgb": partial(boosting.fit, trees=2000, learning_rate=0.05, min_leaf_rows=20),
}
FAMILIES = tuple(_LEARNERS)
BOOSTED_FAMILIES = ("xgb", "lgb")


def validate_families(families: Sequence[str]) -> None:
    """Raise ``ValueError`` if the list is empty or contains an unknown model family."""
    if not families or not set(families) <= set(FAMILIES):
        raise ValueError(
            f"Choose model families among {', '.join(FAMILIES)}; got {list(families)}"
        )


def fit(
    family: str,
    train: DataFrame,
    features: Sequence[str] = FEATURES,
    look_ahead: int | None = None,
) -> DemandModel:
    """Fit a model of the given family.

    ``lr`` is least squares, ``dt`` one tree of depth 5, ``xgb`` 100 boosted trees at a learning
    rate of 0.3, and ``lgb`` 2,000 boosted trees at a rate of 0.05. ``look_ahead`` is passed to
    :func:`loadloom.models.boosting.fit` and is ignored for non-boosted families.
    """
    validate_families([family])
    require_columns(train, (LABEL, *features))
    options = {"look_ahead": look_ahead} if family in BOOSTED_FAMILIES else {}
    return _LEARNERS[family](train, features, **options)


def fit_concurrently(
    requests: Mapping[Hashable, tuple[str, DataFrame]],
    features: Sequence[str] = FEATURES,
    look_ahead: int | None = None,
) -> dict[Hashable, DemandModel]:
    """Fit each ``(family, training data)`` pair concurrently, as one fit's short jobs underutilise the cluster."""
    with ThreadPoolExecutor(len(requests)) as pool:
        futures = {
            key: pool.submit(
                inheritable_thread_target(train.sparkSession)(fit),
                family,
                train,
                features,
                look_ahead,
            )
            for key, (family, train) in requests.items()
        }
        return {key: future.result() for key, future in futures.items()}
