"""Bounded training samples and small linear models fitted on them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(rows: DataFrame, label: str, per_label: int, key: str) -> DataFrame:
    """About ``per_label`` rows of each label, never more than twice that in all.

    Rows are picked by a hash of ``key``, so the same rows come back whatever the layout.
    Labels are counted first, which reads neither texts nor features.
    """
    sizes = {r[0]: r[1] for r in rows.groupBy(label).count().collect() if r[0] is not None}
    if not sizes:
        return rows.limit(0)
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, per_label / n)])
    drawn = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) / float(1 << 30)
    return rows.filter(drawn < share[F.col(label)]).limit(2 * per_label * len(sizes))


def different_values(rows: DataFrame, column: str, wanted: int) -> DataFrame:
    """About ``wanted`` different values of ``column``, never more than twice that.

    Values are picked by their hash. Nulls and repeats are left out, so that they can't
    take the place of others.
    """
    own = F.col(column)
    rows = rows.filter(own.isNotNull()).select(own)
    total = rows.agg(F.approx_count_distinct(F.xxhash64(own))).first()[0]
    drawn = F.pmod(F.xxhash64(own), F.lit(1 << 30)) < int(wanted / max(total, 1) * (1 << 30))
    return rows.filter(drawn).distinct().limit(2 * wanted)


def fit_logistic(x: np.ndarray, y: np.ndarray, weights: np.ndarray | None = None,
                 penalty: float = 1e-4, steps: int = 300) -> np.ndarray:
    """Coefficients of one logistic model per column of ``y`` (values -1 and 1).

    Accelerated gradient descent over all rows, with the step from the largest
    eigenvalue of the features' second moments.
    """
    n = len(x)
    w = np.full((n, 1), 1 / n, np.float32) if weights is None else weights.astype(np.float32)
    top = np.ones(x.shape[1], np.float32)
    for _ in range(20):
        top = x.T @ (w[:, 0] * (x @ top))
        size = float(np.linalg.norm(top)) or 1.0
        top /= size
    rate = 1 / (size / 4 * 1.1 + penalty)
    beta = np.zeros((x.shape[1], y.shape[1]), np.float32)
    ahead = beta
    for k in range(steps):
        pull = -y * w / (1 + np.exp(np.clip(y * (x @ ahead), -30, 30)))
        new = ahead - rate * (x.T @ pull + penalty * ahead)
        ahead = new + k / (k + 3) * (new - beta)
        beta = new
    return beta
