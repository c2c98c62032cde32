"""Sample sizes by the power of the t-test.

The test statistic follows a noncentral t distribution: a shifted normal value over a root of a chi-square.  Its tail is
the normal tail averaged over that root, which Gauss-Legendre quadrature gives to about twelve digits.  These functions run on
reduced tables, one row for each planned test.
"""

from __future__ import annotations

from math import ceil, erfc, lgamma, log, sqrt
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(160)


def t_tail(t: float, freedom: float, shift: float = 0.0) -> float:
    """P(T > t) of the noncentral t distribution with ``freedom`` degrees of freedom and noncentrality ``shift``."""
    width = 10 / sqrt(2 * freedom)
    low, high = max(0.0, 1 - width), 1 + width
    root = low + (high - low) * (_NODES + 1) / 2
    density = np.exp(log(2) + freedom / 2 * log(freedom / 2) - lgamma(freedom / 2)
                     + (freedom - 1) * np.log(root) - freedom * root * root / 2)
    above = np.array([erfc((t * s - shift) / sqrt(2)) / 2 for s in root])
    return float((_WEIGHTS * density * above).sum() * (high - low) / 2)


def _smallest(good, low: float, high: float, whole: bool) -> float:
    """The smallest value above ``low`` that is ``good``, when all values from some point on are; ``high`` is a guess."""
    while not good(high):
        low, high = high, high * 2
    while high - low > (1 if whole else 1e-12 * high):
        middle = (low + high) // 2 if whole else (low + high) / 2
        low, high = (low, middle) if good(middle) else (middle, high)
    return high


def t_test_power(n: int, effect: float, alpha: float = 0.05) -> float:
    """Chance that a two-sided pooled t-test with ``n`` values in each sample rejects, when the true means lie ``effect``
    standard deviations apart."""
    freedom, shift = 2.0 * n - 2, effect * sqrt(n / 2)
    limit = _smallest(lambda t: t_tail(t, freedom) <= alpha / 2, 0.0, 2.0, whole=False)
    return t_tail(limit, freedom, shift) + t_tail(limit, freedom, -shift)


def t_test_sample_size(effect: float, alpha: float = 0.05, power: float = 0.8) -> int:
    """The smallest number of values in each sample, 2 at least, that gives the t-test this ``power``."""
    normal = NormalDist()
    guess = 2 * ((normal.inv_cdf(1 - alpha / 2) + normal.inv_cdf(power)) / effect) ** 2
    return _smallest(lambda n: t_test_power(n, effect, alpha) >= power, 1, max(2, ceil(guess) + 2), whole=True)


def users_per_arm(effect: str | Column, alpha: float = 0.05, power: float = 0.8) -> Column:
    """:func:`t_test_sample_size` of a column of effects; NULL stays NULL."""
    @F.pandas_udf("long")
    def sizes(effects: pd.Series) -> pd.Series:
        return pd.Series([None if pd.isna(e) else t_test_sample_size(e, alpha, power) for e in effects], dtype="Int64")

    return sizes(effect)
