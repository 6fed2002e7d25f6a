"""Statistical helpers that Spark SQL has no built-in for.

Only the chi-square upper tail lives here. It runs as an Arrow-batched pandas
UDF over already-aggregated rows (one per test), never over raw events.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def chi2_upper_tail(x: float, k: int) -> float:
    """P(X >= x) for a chi-square variable with integer ``k`` degrees of freedom.

    Closed forms of the regularized upper incomplete gamma for integer and
    half-integer shape, summed in log space so large statistics do not overflow.
    """
    if x is None or k is None or k <= 0 or math.isnan(x):
        return float("nan")
    if x <= 0:
        return 1.0
    h = x / 2.0
    if k % 2 == 0:
        total = 0.0
        for i in range(k // 2):
            total += math.exp(i * math.log(h) - math.lgamma(i + 1) - h)
        return min(1.0, total)
    total = math.erfc(math.sqrt(h))
    log_lead = 0.5 * math.log(2.0 * x / math.pi) - h
    for i in range(1, (k - 1) // 2 + 1):
        # log of 1 * 3 * ... * (2i - 1)
        log_odd = math.lgamma(2 * i + 1) - i * math.log(2.0) - math.lgamma(i + 1)
        total += math.exp(log_lead + (i - 1) * math.log(x) - log_odd)
    return min(1.0, total)


@F.pandas_udf(T.DoubleType())
def chi2_p_value(statistic: pd.Series, df: pd.Series) -> pd.Series:
    """Upper-tail p-value of a chi-square statistic; null where either input is null."""
    out = []
    for x, k in zip(statistic, df):
        if pd.isna(x) or pd.isna(k):
            out.append(None)
        else:
            out.append(chi2_upper_tail(float(x), int(k)))
    return pd.Series(out, dtype="float64")
