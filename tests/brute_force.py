"""Brute-force, single-node reference implementations for validating the distributed models."""

from dataclasses import dataclass
from datetime import date, timedelta

import numpy as np
import pandas as pd

from tillwise.operators.demand import CATEGORICAL_FEATURES, NUMERIC_FEATURES

NUMERIC_COLUMNS = list(NUMERIC_FEATURES)
CATEGORICAL_COLUMNS = list(CATEGORICAL_FEATURES)


@dataclass
class DensePoisson:
    """Poisson regression fitted with Newton's method on the full one-hot design matrix."""

    training: pd.DataFrame
    alpha: float = 0.1

    def __post_init__(self):
        self.levels = [
            (c, value)
            for c in CATEGORICAL_COLUMNS
            for value in self.training[c].unique()
        ]
        design = self._design(self.training)
        target = self.training.quantity.to_numpy(float)
        penalty = np.r_[0, np.full(design.shape[1] - 1, self.alpha)]

        def loss(weights):
            with np.errstate(over="ignore"):
                log_rate = design @ weights
                return (
                    np.mean(np.exp(log_rate) - target * log_rate)
                    + penalty @ weights**2 / 2
                )

        weights, step = np.zeros(len(penalty)), 1
        while np.abs(step).max() > 1e-9:
            fitted = np.exp(design @ weights)
            gradient = design.T @ (fitted - target) / len(target) + penalty * weights
            hessian = (design.T * fitted) @ design / len(target) + np.diag(penalty)
            step = np.linalg.solve(hessian, -gradient)
            while loss(weights + step) > loss(weights) + 1e-13:
                step /= 2
            weights += step
        self.weights = weights

    def _design(self, df: pd.DataFrame) -> np.ndarray:
        train_df = self.training[NUMERIC_COLUMNS].astype(float)
        scaled = (df[NUMERIC_COLUMNS] - train_df.mean()) / train_df.std(ddof=0).replace(
            0, 1
        )
        indicators = [df[column].to_numpy() == value for column, value in self.levels]
        return np.column_stack([np.ones(len(df)), scaled, *indicators]).astype(float)

    @property
    def coefficients(self) -> dict[str, float]:
        names = [f"numeric__{name}" for name in NUMERIC_COLUMNS]
        names += [f"categorical__{column}_{value}" for column, value in self.levels]
        return dict(zip(names, self.weights[1:]))

    def predict(self, df: pd.DataFrame) -> np.ndarray:
        return np.exp(self._design(df) @ self.weights)


def recursive_forecast(predict, features: pd.DataFrame, cutoff: date) -> pd.DataFrame:
    """Recursively forecast 14 days per store-product pair, returning one column per day."""
    observed_df = features[features.sale_date <= cutoff]
    wide_df = observed_df.pivot(
        index=CATEGORICAL_COLUMNS, columns="sale_date", values="quantity"
    ).iloc[:, -28:]
    wide_df = wide_df.astype(float)
    for day in (cutoff + timedelta(step) for step in range(1, 15)):
        history = wide_df.to_numpy()
        wide_df[day] = predict(
            wide_df.index.to_frame(index=False).assign(
                day_of_week=day.weekday(),
                month=day.month,
                quarter=(day.month + 2) // 3,
                year=day.year,
                is_weekend=int(day.weekday() >= 5),
                lag_1_qty=history[:, -1],
                lag_7_qty=history[:, -7],
                lag_14_qty=history[:, -14],
                rolling_7_avg=history[:, -7:].mean(axis=1),
                rolling_28_avg=history[:, -28:].mean(axis=1),
            )
        )
    return wide_df.iloc[:, -14:]


def exact_tree_predictions(
    features, target, sample_weight, is_categorical, depth: int, min_leaf_rows: int
):
    """Return training-set predictions from a regression tree fitted by exhaustive split search."""

    def squared_error(subset) -> float:
        samples = target[subset].repeat(sample_weight[subset].astype(int))
        return np.var(samples) * len(samples)

    best_split = None
    best_error = squared_error(slice(None)) - 1e-9
    for column, categorical in zip(features.T, is_categorical if depth else []):
        for value in np.unique(column):
            left_mask = column == value if categorical else column <= value
            if min(left_mask.sum(), (~left_mask).sum()) >= min_leaf_rows:
                error = squared_error(left_mask) + squared_error(~left_mask)
                if error < best_error:
                    best_split, best_error = left_mask, error - 1e-9
    predictions = np.full(len(target), np.average(target, weights=sample_weight))
    for mask in () if best_split is None else (best_split, ~best_split):
        predictions[mask] = exact_tree_predictions(
            features[mask],
            target[mask],
            sample_weight[mask],
            is_categorical,
            depth - 1,
            min_leaf_rows,
        )
    return predictions


def standardise_rfm(
    rfm: pd.DataFrame, train_df: pd.DataFrame | None = None
) -> np.ndarray:
    """Return standardised RFM feature vectors, using statistics from ``train_df`` if given."""

    def extract_features(df):
        spend = df.monetary.astype(float).clip(lower=0)
        return np.column_stack([df.recency, np.log1p(df.frequency), np.log1p(spend)])

    train_features = extract_features(rfm if train_df is None else train_df)
    return (extract_features(rfm) - train_features.mean(axis=0)) / train_features.std(
        axis=0
    )


def pairwise_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points[:, None] - np.asarray(other_points), axis=2)


def lowest_kmeans_cost(points: np.ndarray, k: int, n_init: int = 40) -> float:
    """Return the lowest within-cluster sum of squares over random restarts of Lloyd's algorithm."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(n_init):
        centroids = rng.choice(np.unique(points, axis=0), k, replace=False)
        for _ in range(40):
            labels = pairwise_distances(points, centroids).argmin(axis=1)
            centroids = [
                points[labels == label].mean(axis=0) for label in np.unique(labels)
            ]
        costs.append(np.square(pairwise_distances(points, centroids).min(axis=1)).sum())
    return min(costs)


def silhouette_scores(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute each point's silhouette score from all pairwise distances."""
    scores = np.zeros(len(points))
    clusters = {label: labels == label for label in set(labels)}
    for index, label in enumerate(labels):
        distances = np.linalg.norm(points - points[index], axis=1)
        if clusters[label].sum() > 1:
            intra_dist = distances[clusters[label]].sum() / (clusters[label].sum() - 1)
            inter_dist = min(
                distances[mask].mean()
                for other, mask in clusters.items()
                if other != label
            )
            scores[index] = (inter_dist - intra_dist) / (
                max(intra_dist, inter_dist) or 1
            )
    return scores
