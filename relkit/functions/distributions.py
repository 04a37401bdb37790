"""Upper-tail probabilities of the F, Student t and chi-square distributions.

Test statistics are aggregated on Spark; turning one statistic into a p-value is a
scalar computation, done here from the power series of the incomplete beta function
and the finite sum for the chi-square tail.
"""

from __future__ import annotations

import math

from relkit.functions.shipping import ship_by_value

ship_by_value(__name__)


def betainc(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta I_x(a, b), from its power series in x.

    Above the mean of the distribution the series runs slowly, so the other tail is taken."""
    if x <= 0.0 or x >= 1.0:
        return float(x >= 1.0)
    if x > a / (a + b):
        return 1.0 - _beta_series(b, a, 1.0 - x)
    return _beta_series(a, b, x)


def _beta_series(a: float, b: float, x: float) -> float:
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    term = math.exp(a * math.log(x) + b * math.log1p(-x) - log_beta) / a
    total, n = 0.0, 0
    while term > total * 1e-17:
        total += term
        term *= x * (a + b + n) / (a + 1 + n)
        n += 1
    return total


def f_sf(f: float | None, d1: float | None, d2: float | None) -> float | None:
    """P(F > f) for the F distribution with (d1, d2) degrees of freedom."""
    if f is None or d1 is None or d2 is None or d1 <= 0 or d2 <= 0 or math.isnan(f):
        return None
    if f <= 0:
        return 1.0
    return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def t_two_sided(t: float | None, df: float | None) -> float | None:
    """P(|T| > |t|) for Student's t with ``df`` degrees of freedom."""
    if t is None or df is None or df <= 0 or math.isnan(t) or math.isnan(df):
        return None
    return betainc(df / 2.0, 0.5, df / (df + t * t))


def chi2_sf(x: float | None, dof: float | None) -> float | None:
    """P(X > x) for the chi-square distribution with ``dof`` degrees of freedom."""
    if x is None or dof is None or dof <= 0 or math.isnan(x):
        return None
    # Whole degrees of freedom: two more add one term to the tail of 1 or 2.
    half, dof = max(x, 0.0) / 2.0, round(dof)
    tail, shape = (math.erfc(math.sqrt(half)), 0.5) if dof % 2 else (math.exp(-half), 1.0)
    while half > 0 and shape < dof / 2.0:
        tail += math.exp(shape * math.log(half) - half - math.lgamma(shape + 1.0))
        shape += 1.0
    return min(tail, 1.0)
