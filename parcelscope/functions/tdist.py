"""Two-sided Student-t tail probability, vectorised for Arrow batches.

Spark SQL has no incomplete beta function, so the p-value of a regression
slope is computed here.  It runs on the aggregated fit rows only (one row per
fitted group), never on the data rows.  The functions are built inside
``_build`` so that Spark ships them to Python workers by value: workers need
only NumPy and pandas, not this package.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _build():
    import math

    tiny, eps, max_steps = 1e-300, 1e-16, 2000

    def beta_fraction(a: float, b: float, x: float) -> float:
        """Continued fraction of the incomplete beta function (modified Lentz)."""
        c = 1.0
        d = 1.0 - (a + b) * x / (a + 1.0)
        d = 1.0 / (d if abs(d) > tiny else tiny)
        h = d
        for m in range(1, max_steps + 1):
            m2 = 2 * m
            even = m * (b - m) * x / ((a + m2 - 1.0) * (a + m2))
            odd = -(a + m) * (a + b + m) * x / ((a + m2) * (a + m2 + 1.0))
            for coef in (even, odd):
                d = 1.0 + coef * d
                d = 1.0 / (d if abs(d) > tiny else tiny)
                c = 1.0 + coef / c
                c = c if abs(c) > tiny else tiny
                h *= d * c
            if abs(d * c - 1.0) < eps:
                break
        return h

    def log_gamma_ratio(a: float, b: float) -> float:
        """ln Gamma(a + b) - ln Gamma(a), without cancellation when a is large."""
        if a < 1e5:
            return math.lgamma(a + b) - math.lgamma(a)
        # Gamma(a + b) / Gamma(a) = a^b (1 + c1 / a + c2 / a^2 + ...)
        c1 = b * (b - 1) / 2
        c2 = b * (b - 1) * (b - 2) * (3 * b - 1) / 24
        return b * math.log(a) + math.log1p(c1 / a + c2 / (a * a))

    def regularized_beta(a: float, b: float, x: float, y: float | None = None) -> float:
        """I_x(a, b) for a, b > 0 and 0 <= x <= 1; ``y`` is 1 - x when known exactly."""
        y = 1.0 - x if y is None else y
        if x <= 0.0:
            return 0.0
        if y <= 0.0:
            return 1.0
        log_x = math.log1p(-y) if y < 0.5 else math.log(x)
        log_y = math.log1p(-x) if x < 0.5 else math.log(y)
        # ln B(a, b) = ln Gamma(b) - (ln Gamma(a + b) - ln Gamma(a)), taking the
        # ratio over the larger argument.
        if a >= b:
            log_beta = math.lgamma(b) - log_gamma_ratio(a, b)
        else:
            log_beta = math.lgamma(a) - log_gamma_ratio(b, a)
        log_front = a * log_x + b * log_y - log_beta
        if x < (a + 1.0) / (a + b + 2.0):
            return math.exp(log_front) * beta_fraction(a, b, x) / a
        return 1.0 - math.exp(log_front) * beta_fraction(b, a, y) / b

    def t_two_sided_p(t: float, df: float) -> float:
        """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom."""
        if t is None or df is None or math.isnan(t) or math.isnan(df) or df <= 0:
            return float("nan")
        if math.isinf(t):
            return 0.0
        t2 = t * t
        if t2 >= 1e300:
            return 0.0
        if df >= 1e8:
            # With this many degrees of freedom the t distribution is normal after
            # the transform z = t (1 - 1/(4 df)) / sqrt(1 + t^2 / (2 df)); its
            # relative error (about t^4 / df^2) is far below the incomplete
            # beta function's rounding here.
            z = abs(t) * (1.0 - 0.25 / df) / math.sqrt(1.0 + t2 / (2.0 * df))
            return math.erfc(z / math.sqrt(2.0))
        # z = df / (df + t^2) and 1 - z, each computed directly.
        return regularized_beta(df / 2.0, 0.5, df / (df + t2), t2 / (df + t2))

    def t_pvalue_batch(t: pd.Series, df: pd.Series) -> pd.Series:
        values = [
            None if (tv is None or dv is None or math.isnan(tv) or math.isnan(dv))
            else t_two_sided_p(float(tv), float(dv))
            for tv, dv in zip(t.astype("float64"), df.astype("float64"))
        ]
        return pd.Series(values, dtype="float64")

    return regularized_beta, t_two_sided_p, t_pvalue_batch


regularized_beta, t_two_sided_p, _t_pvalue_batch = _build()

# Two-sided p-value of ``t`` with ``df`` degrees of freedom; NULL in, NULL out.
t_pvalue = F.pandas_udf(_t_pvalue_batch, T.DoubleType())
