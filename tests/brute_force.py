"""Single-machine reference implementations used to compute expected results in tests."""

import json
import math
import statistics
from datetime import timedelta

import numpy as np

from loadloom.schema import FEATURES, INTEGER_FEATURES


def compute_features(hour, history):
    """Compute the features for ``hour`` from the preceding hourly rows in ``history``; undefined features are None."""
    totals = [row["total_kwh"] for row in history]
    hour_dow_totals = [
        row["total_kwh"]
        for row in history
        if (hour - row["hour"]) % timedelta(weeks=1) == timedelta(0)
    ]
    features = dict.fromkeys(FEATURES)
    features.update(
        hour_of_day=hour.hour,
        day_of_week=hour.weekday(),
        month=hour.month,
        is_weekend=hour.weekday() // 5,
    )
    for name, phase in {
        "hour": hour.hour / 24,
        "dow": hour.weekday() / 7,
        "month": (hour.month - 1) / 12,
    }.items():
        features[f"{name}_sin"], features[f"{name}_cos"] = math.sin(
            phase * math.tau
        ), math.cos(phase * math.tau)
    features.update({f"lag_{n}": totals[-n] for n in (1, 24, 168) if len(totals) >= n})
    features.update(
        {
            f"roll_mean_{n}h": statistics.fmean(totals[-n:])
            for n in (3, 6, 24, 168)
            if len(totals) >= n
        }
    )
    if history:
        features.update(
            n_sessions_lag1=float(history[-1]["n_sessions"]),
            avg_kwh_lag1=history[-1]["avg_kwh"],
        )
    if len(totals) >= 2:
        features["diff_lag1"] = totals[-1] - totals[-2]
    if len(totals) >= 24:
        features["roll_std_24h"] = float(np.std(totals[-24:], ddof=1))
    if hour_dow_totals:
        features["hour_dow_mean"] = statistics.fmean(hour_dow_totals)
    return features


def predict(model, row):
    """Return the model's prediction for a single feature dict."""
    x = [row[name] for name in model.features]
    prediction = model.intercept + sum(
        weight * value for weight, value in zip(model.weights, x)
    )
    for tree in model.trees:
        node = 0
        while tree.feature[node] >= 0:
            node = (
                tree.left[node]
                if x[tree.feature[node]] <= tree.threshold[node]
                else tree.right[node]
            )
        prediction += float(tree.value[node])
    return prediction


def forecast(model, history, latest_hour, horizon):
    """Recursively forecast ``horizon`` hours after ``latest_hour``, feeding each prediction back into the history."""
    history = list(history)
    for step in range(1, horizon + 1):
        hour = latest_hour + timedelta(hours=step)
        features = compute_features(hour, history)
        if features["hour_dow_mean"] is None:
            features["hour_dow_mean"] = features["roll_mean_168h"]
        history.append(
            history[-1] | {"hour": hour, "total_kwh": predict(model, features)}
        )
    return [row["total_kwh"] for row in history[-horizon:]]


def _parse_strict_json(text):
    return json.loads(text, parse_constant=int)


def _is_valid_value(name, value):
    if isinstance(value, str):
        try:
            value = float(value)
        except ValueError:
            return False
    return (
        isinstance(value, int | float)
        and math.isfinite(value)
        and (name not in INTEGER_FEATURES or value % 1 == 0)
    )


def validate_request(body):
    """Return a request's status, instance count, invalid instance count and first invalid index."""
    try:
        request = _parse_strict_json(body)
    except ValueError:
        return "bad_json", None, None, None
    instances = request.get("instances") if isinstance(request, dict) else None
    if not isinstance(instances, list):
        return "no_instances", None, None, None
    invalid_indices = [
        index
        for index, instance in enumerate(instances)
        if not (
            isinstance(instance, dict)
            and all(_is_valid_value(name, instance.get(name)) for name in FEATURES)
        )
    ]
    status = "bad_instance" if invalid_indices else "ok" if instances else "empty"
    return (
        status,
        len(instances),
        len(invalid_indices),
        invalid_indices[0] if invalid_indices else None,
    )


def fit_least_squares(train_pdf, features=FEATURES):
    """Fit minimum-norm least squares to a pandas DataFrame; return the standardised weights and a predict function."""
    x = train_pdf[list(features)].to_numpy(float)
    y = train_pdf["total_kwh"].to_numpy()
    mean = x.mean(axis=0)
    scale = np.where(np.ptp(x, axis=0) > 1e-12, x.std(axis=0), np.inf)
    weights = np.linalg.pinv((x - mean) / scale, rcond=1e-10) @ (y - y.mean())
    return (
        weights,
        lambda pdf: y.mean()
        + (pdf[list(features)].to_numpy(float) - mean) / scale @ weights,
    )


def regression_metrics(actual, predicted):
    """Compute ``mae``, ``rmse`` and ``r2`` from actual and predicted values."""
    errors = np.asarray(actual) - np.asarray(predicted)
    return {
        "mae": np.abs(errors).mean(),
        "rmse": np.sqrt((errors**2).mean()),
        "r2": 1 - (errors**2).mean() / np.var(actual),
    }


def greedy_tree_squared_error(x, y, depth):
    """Return the training sum of squared errors of a greedy tree fitted with exhaustive split search."""
    left_mask, best_gain = None, 0.0
    for column in x.T if depth else ():
        order = np.argsort(column)
        left_sum = np.cumsum(y[order] - y.mean())[:-1]
        n_left = np.arange(1, len(y))
        gain = np.where(
            np.diff(column[order]) > 0, left_sum**2 / n_left / (len(y) - n_left), 0
        )
        if len(gain) and gain.max() > best_gain:
            left_mask, best_gain = column <= column[order][gain.argmax()], gain.max()
    if left_mask is None:
        return ((y - y.mean()) ** 2).sum()
    return sum(
        greedy_tree_squared_error(x[mask], y[mask], depth - 1)
        for mask in (left_mask, ~left_mask)
    )


def fit_boosted_trees(x, y, trees, learning_rate, min_leaf_rows):
    """Fit depth-5 gradient-boosted trees on 63 quantile thresholds per feature; return the splits and residuals."""
    thresholds = np.sort(x, axis=0)[(len(x) - 1) * np.arange(1, 64) // 64].T
    goes_left = (x[:, :, None] <= thresholds).reshape(len(x), -1)
    residuals, all_splits = y - y.mean(), []

    def grow_tree(rows, depth):
        n_left = goes_left[rows].sum(axis=0)
        size_products = np.where(
            np.minimum(n_left, len(rows) - n_left) >= min_leaf_rows,
            n_left * (len(rows) - n_left),
            np.inf,
        )
        gains = (
            (residuals[rows] - residuals[rows].mean()) @ goes_left[rows]
        ) ** 2 / size_products
        if depth == 5 or gains.max() <= 0:
            residuals[rows] -= learning_rate * residuals[rows].mean()
            return []
        best_index = np.flatnonzero(gains >= gains.max() * (1 - 1e-9))[0]
        children = rows[goes_left[rows, best_index]], rows[~goes_left[rows, best_index]]
        return [
            (best_index // 63, thresholds.flat[best_index]),
            *(split for child in children for split in grow_tree(child, depth + 1)),
        ]

    for _ in range(trees):
        all_splits.append(grow_tree(np.arange(len(x)), 0))
    return all_splits, residuals
