"""Tail probabilities for the drift tests.

Spark SQL has no gamma or error function, so the chi-squared tail is a
vectorised pandas UDF.  It runs on aggregated rows (one per model, window and
column), never on raw data.  The Kolmogorov-Smirnov tail is a native
expression.
"""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# Ship this module's functions with the task instead of importing the package
# on every executor.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def upper_gamma_regularized(a: float, x: float) -> float:
    """Q(a, x) = Gamma(a, x) / Gamma(a), by series or continued fraction."""
    if x is None or a is None or math.isnan(x) or math.isnan(a) or a <= 0:
        return float("nan")
    if x <= 0:
        return 1.0
    log_front = -x + a * math.log(x) - math.lgamma(a)
    if x < a + 1.0:
        term = 1.0 / a
        total = term
        ap = a
        for _ in range(10000):
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        return min(1.0, max(0.0, 1.0 - total * math.exp(log_front)))
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 10000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        if abs(d) < tiny:
            d = tiny
        c = b + an / c
        if abs(c) < tiny:
            c = tiny
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return min(1.0, max(0.0, math.exp(log_front) * h))


def chi2_sf(statistic: float, dof: float) -> float:
    """Upper tail of the chi-squared distribution."""
    if statistic is None or dof is None or pd.isna(statistic) or pd.isna(dof):
        return float("nan")
    if dof <= 0:
        return 1.0
    return upper_gamma_regularized(dof / 2.0, statistic / 2.0)


@F.pandas_udf(DoubleType())
def chi2_pvalue_udf(statistic: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series([chi2_sf(s, d) for s, d in zip(statistic, dof)], dtype="float64")


def chi2_pvalue(statistic: Column, dof: Column) -> Column:
    """Chi-squared p-value; null in, null out."""
    return F.when(statistic.isNull() | dof.isNull(), F.lit(None).cast("double")).otherwise(
        F.nanvl(chi2_pvalue_udf(statistic, dof.cast("double")), F.lit(None).cast("double"))
    )


def ks_pvalue(statistic: Column, n: Column, m: Column, terms: int = 100) -> Column:
    """Asymptotic two-sample Kolmogorov-Smirnov p-value.

    With L = D * sqrt(nm / (n + m)): 2 * sum_{k=1..terms} (-1)^(k-1) exp(-2 k^2 L^2),
    clamped to [0, 1], and 1 when L < 0.2.
    """
    lam = statistic * F.sqrt(n.cast("double") * m.cast("double") / (n + m).cast("double"))
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(terms)),
        F.lit(0.0),
        lambda acc, k: acc
        + F.pow(F.lit(-1.0), k - 1) * F.exp(F.lit(-2.0) * k.cast("double") * k.cast("double") * lam * lam),
    )
    p = F.least(F.greatest(F.lit(2.0) * series, F.lit(0.0)), F.lit(1.0))
    return F.when(statistic.isNull(), F.lit(None).cast("double")).when(lam < 0.2, F.lit(1.0)).otherwise(p)
