"""Logistic regression with non-negative weights, trained on a bounded sample of labelled documents.

Features can only raise the score, so a bad text cannot evade detection by padding itself with good-looking content.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.arguments import require_positive
from matinee.llm.batches import sanitize_text
from matinee.runtime import materialize

MAX_SWEEPS, TOLERANCE = 200, 1e-3

# A sparse feature column: the row indices and values of its non-zero entries.
Feature = tuple[np.ndarray, np.ndarray | float]


def positive_label_rates(labels: DataFrame, label_col: str) -> DataFrame:
    """Return the fraction of non-null labels that are positive for each labelled ``doc_id``, as ``label``."""
    binary = labels.select(
        "doc_id", (F.col(label_col).cast("int") > 0).cast("double").alias("label")
    ).dropna()
    return binary.groupBy("doc_id").agg(F.avg("label").alias("label"))


def sample_labelled_docs(
    docs: DataFrame, label_rates: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents by id hash, returning ``doc_id``, ``text`` and ``label``.

    Duplicate ids are resolved by keeping the text that sorts last.
    """
    require_positive(max_rows=max_rows)
    matched = label_rates.join(docs.select("doc_id").distinct(), "doc_id")
    sampled = materialize(
        matched.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    texts = docs.select("doc_id", sanitize_text().alias("text")).join(
        F.broadcast(sampled), "doc_id"
    )
    return texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def to_sparse_columns(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, n_columns: int
) -> list[Feature]:
    """Convert a sparse matrix in coordinate (COO) format to one ``Feature`` per column."""
    parts = np.split(
        np.argsort(columns, kind="stable"),
        np.cumsum(np.bincount(columns, minlength=n_columns)),
    )
    return [(rows[part], values[part]) for part in parts[:-1]]


def fit_nonnegative_logistic(
    features: Sequence[Feature],
    labels: np.ndarray,
    l1_penalty: np.ndarray | float,
    l2_penalty: float,
    coupling: Sequence[Feature] = (),
) -> tuple[float, np.ndarray]:
    """Fit a bias and weights w >= 0 that minimise log loss + ``l1_penalty`` . w + w . (C + ``l2_penalty``) . w / 2.

    C is an optional sparse symmetric matrix whose columns are given by ``coupling``.

    The loss uses balanced class weights, so the logit is a log likelihood ratio, independent of the class prior. If
    only one class is present, all weights are zero. The solver is cyclic coordinate descent with bounded Newton steps
    (Genkin, Lewis and Madigan, 2007).
    """
    bias, weights, logits = 0.0, np.zeros(len(features)), np.zeros(len(labels))
    if not 0 < labels.sum() < len(labels):
        return bias, weights
    weighted_labels = labels / (2 * labels.mean())
    sample_weights = weighted_labels + (1 - labels) / (2 * (1 - labels.mean()))
    l1, coupling = np.broadcast_to(l1_penalty, len(weights)), coupling or [
        (np.zeros(0, int),) * 2
    ] * len(weights)
    penalty_hess = [
        l2_penalty + coefs[neighbours == j].sum()
        for j, (neighbours, coefs) in enumerate(coupling)
    ]

    def newton_step(
        rows: np.ndarray | slice,
        values: np.ndarray | float,
        grad: float = 0,
        hess: float = 0,
    ) -> float:
        probs = sigmoid(logits[rows])
        grad += (values * (sample_weights[rows] * probs - weighted_labels[rows])).sum()
        hess += (values * values * sample_weights[rows] * probs * (1 - probs)).sum()
        return -grad / max(hess, abs(grad), 1e-12)

    for sweep in range(MAX_SWEEPS):
        prev_params = np.append(weights, bias)
        is_full_sweep = sweep % 10 == 0
        for j in range(len(features)) if is_full_sweep else np.flatnonzero(weights):
            (rows, values), (neighbours, coefs) = features[j], coupling[j]
            penalty_grad = l1[j] + l2_penalty * weights[j] + coefs @ weights[neighbours]
            delta = max(
                newton_step(rows, values, penalty_grad, penalty_hess[j]), -weights[j]
            )
            weights[j] += delta
            logits[rows] += delta * values
        delta = newton_step(slice(None), 1.0)
        bias, logits = bias + delta, logits + delta
        if (
            is_full_sweep
            and np.abs(np.append(weights, bias) - prev_params).max() < TOLERANCE
        ):
            break
    return float(bias), weights
