"""Label preparation, the holdout split and logistic regression shared by the classifiers."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32


def held_out() -> Column:
    """Return whether ``doc_id`` is in the third of ids whose labels are held out for evaluation."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def to_binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one ``label`` per ``doc_id``, dropping non-binary values. Conflicts resolve to 1."""
    valid_labels = labels.select("doc_id", col(column).cast("int").alias("label"))
    valid_labels = valid_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    return valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def compute_logits(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the logit of each row. The last element of ``weights`` is the intercept."""
    return features @ weights[:-1] + weights[-1]


def log_loss(logits: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> float:
    """Return the negative log-likelihood of ``labels`` given ``logits``, weighted by ``counts``."""
    return float(counts @ np.logaddexp(0, np.where(labels > 0, -logits, logits)))


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    ridge: float,
    counts: np.ndarray | None = None,
) -> np.ndarray:
    """Fit weights and intercept by damped Newton steps; finite even with one class or no rows."""
    counts = np.ones(len(labels)) if counts is None else counts
    design = np.column_stack([features, np.ones(len(labels))])
    penalty = np.append(np.full(features.shape[1], ridge), 0.01)

    def compute_loss(weights: np.ndarray) -> float:
        return log_loss(design @ weights, labels, counts) + penalty @ weights**2 / 2

    weights = np.zeros(design.shape[1])
    for _ in range(50):
        probabilities = sigmoid(design @ weights)
        gradient = design.T @ (counts * (probabilities - labels)) + penalty * weights
        weighted_design = (
            design * np.sqrt(counts * probabilities * (1 - probabilities))[:, None]
        )
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + np.diag(penalty), gradient
        )
        if gradient @ step < 1e-3:
            break
        while compute_loss(weights - step) > compute_loss(weights):
            step /= 2
        weights -= step
    return weights
