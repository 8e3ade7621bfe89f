"""Features and the Lasso fit against NumPy computations."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from gaffer.operators import features as FE


@pytest.fixture(scope="module")
def train(spark, sf01):
    return FE.training_set(spark, sf01).cache()


def coordinate_descent(X, y, alpha, tol=1e-13, max_sweeps=50000):
    n, p = X.shape
    xm, ym = X.mean(0), y.mean()
    Xc, yc = X - xm, y - ym
    col = (Xc ** 2).sum(0) / n
    w = np.zeros(p)
    r = yc.copy()
    for _ in range(max_sweeps):
        biggest = 0.0
        for j in range(p):
            if col[j] == 0:
                continue
            rho = Xc[:, j] @ r / n + col[j] * w[j]
            new = np.sign(rho) * max(abs(rho) - alpha, 0.0) / col[j]
            if new != w[j]:
                r -= Xc[:, j] * (new - w[j])
                biggest = max(biggest, abs(new - w[j]))
                w[j] = new
        if biggest < tol:
            break
    b = ym - xm @ w
    return w, b


def test_training_rows_filter(train):
    assert train.where(F.col("rolling_avg_minutes_element_p10") < 45).count() == 0
    assert train.columns[:4] == ["season", "element", "fixture", "total_points"]
