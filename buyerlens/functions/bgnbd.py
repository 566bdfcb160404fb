"""BG/NBD purchase model and Gamma-Gamma spend model as column expressions.

Notation: x is the purchase count, tx the age at the last purchase and T the
age today, all in the same time unit; t is a forecast horizon. Formulas follow
Fader, Hardie and Lee, "Counting Your Customers the Easy Way" (2005) and
"RFM and CLV: Using Iso-Value Curves for Customer Base Analysis" (2005).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buyerlens.functions.special import lgamma, log_add_exp, with_lgamma


def _lit(v) -> Column:
    return v if isinstance(v, Column) else F.lit(float(v))


BGNBD_PARAM_NAMES = ("r", "alpha", "a", "b")
GAMMA_GAMMA_PARAM_NAMES = ("p", "q", "v")


def with_param_columns(df: DataFrame, names: Sequence[str], values: Sequence[float]) -> DataFrame:
    """Add model parameters as literal columns, so likelihood frames can also take per-row parameters."""
    return df.select("*", *[F.lit(float(v)).alias(n) for n, v in zip(names, values)])


def bgnbd_log_likelihood_frame(df: DataFrame, x: str = "x", tx: str = "tx", T: str = "T") -> DataFrame:
    """Add ``ll``, the per-row BG/NBD log-likelihood ln L(r, alpha, a, b | x, tx, T).

    Parameters are read from columns r, alpha, a and b. The terms are built in
    stages so that every expression stays small.
    """
    r, alpha, a, b = (F.col(n) for n in BGNBD_PARAM_NAMES)
    base = df.select("*", F.col(x).cast("double").alias("_x"))
    xd = F.col("_x")
    lg = with_lgamma(
        base,
        {
            "_lg_rx": r + xd,
            "_lg_r": r,
            "_lg_ab": a + b,
            "_lg_bx": b + xd,
            "_lg_b": b,
            "_lg_abx": a + b + xd,
        },
    )
    # b + x - 1 is only used when x > 0, where it is positive.
    safe = F.when(xd > 0, b + xd - 1).otherwise(F.lit(1.0))
    terms = lg.select(
        "*",
        (-(r + xd) * F.log(alpha + F.col(T))).alias("_a3"),
        (F.log(a) - F.log(safe) - (r + xd) * F.log(alpha + F.col(tx))).alias("_a4"),
    )
    ll = (
        F.col("_lg_rx") - F.col("_lg_r") + r * F.log(alpha)
        + F.col("_lg_ab") + F.col("_lg_bx") - F.col("_lg_b") - F.col("_lg_abx")
        + F.when(xd > 0, log_add_exp(F.col("_a3"), F.col("_a4"))).otherwise(F.col("_a3"))
    )
    return terms.select(*df.columns, ll.alias("ll"))


def bgnbd_log_likelihood_sums(
    points: Sequence[np.ndarray], x: np.ndarray, tx: np.ndarray, T: np.ndarray, weight: np.ndarray
) -> np.ndarray:
    """The weighted sum of all rows' BG/NBD log-likelihoods at each parameter point.

    Log-gamma terms depend on x alone and are worked out once for every different x, and
    logarithms of ages once for every different alpha.
    """
    counts, place = np.unique(x, return_inverse=True)
    rows_of = np.bincount(place, weight, len(counts))
    bought = x > 0
    xb, wb = x[bought], weight[bought]
    ages: dict[float, tuple[np.ndarray, np.ndarray]] = {}
    sums = np.zeros(len(points))
    for i, (r, alpha, a, b) in enumerate(points):
        if alpha not in ages:
            today = np.log(alpha + T)
            ages[alpha] = today, today[bought] - np.log(alpha + tx[bought])
        today, since = ages[alpha]
        fixed = r * math.log(alpha) - math.lgamma(r) + math.lgamma(a + b) - math.lgamma(b)
        by_count = [fixed + math.lgamma(r + k) + math.lgamma(b + k) - math.lgamma(a + b + k) for k in counts]
        gone = math.log(a) - np.log(b + xb - 1) + (r + xb) * since
        sums[i] = rows_of @ by_count - weight @ ((r + x) * today) + wb @ np.logaddexp(0.0, gone)
    return sums


def p_alive(x: Column, tx: Column, T: Column, params: Sequence) -> Column:
    """Probability that a customer is still active: 1 for customers who never bought."""
    r, alpha, a, b = (_lit(p) for p in params)
    xd = x.cast("double")
    safe = F.when(xd > 0, b + xd - 1).otherwise(F.lit(1.0))
    log_ratio = F.log(a) - F.log(safe) + (r + xd) * (F.log(alpha + T) - F.log(alpha + tx))
    return F.when(xd > 0, F.lit(1.0) / (F.lit(1.0) + F.exp(log_ratio))).otherwise(F.lit(1.0))


def _row_terms(z: Column, p1: float, q1: float, tol: float = 1e-16) -> Column:
    """Terms the series needs for one row: its own z sets the geometric decay.

    Term ratios are z (p1 + k)(q1 + k) / ((c + k)(k + 1)), at most z once k
    exceeds |p1| + |q1|, so that many extra terms are added before the
    geometric bound applies. The number grows with the horizon over alpha + T.
    """
    extra = math.ceil(abs(p1) + abs(q1)) + 20
    decay = F.ceil(F.lit(math.log(tol)) / F.log(z))
    return F.when(z <= 0, F.lit(1)).otherwise(decay.cast("int") + F.lit(extra))


def _regularised(params: Sequence[float]) -> tuple[float, float, float, float]:
    """Step off the removable singularities a = 1 and a + b = 1 by a negligible amount."""
    r, alpha, a, b = (float(p) for p in params)
    if abs(a - 1.0) < 1e-9:
        a = 1.0 + 1e-7
    if abs(a + b - 1.0) < 1e-9:
        b = b + 1e-7
    return r, alpha, a, b


#: From this z on, the series in 1 - z takes over where the parameters allow it.
_FAR = 0.75


def _hypergeometric(p: float, q: float, c: Column, z: Column, terms: Column) -> Column:
    """Gauss's series 2F1(p, q; c; z), folded from its last term with ``aggregate``."""

    def step(acc, k):
        kd = k.cast("double")
        return F.lit(1.0) + z * (F.lit(p) + kd) * (F.lit(q) + kd) / ((c + kd) * (kd + 1.0)) * acc

    return F.aggregate(F.sequence(terms - 1, F.lit(0), F.lit(-1)), F.lit(1.0), step)


def _hypergeometric_near_one(xd: Column, w: Column, params: tuple[float, float, float, float]) -> Column | None:
    """2F1(a + b - 1 - r, a - 1; a + b + x - 1; 1 - w) from two series in w, or None where they would cancel out.

    The connection formula for z = 1 - w, its second series turned by Euler's transformation so
    that no series parameter grows with x. With w up to 1/4, some hundred terms are the most it takes.
    """
    r, _, a, b = params
    shift = r - a + 1.0
    wave = math.sin(math.pi * shift)
    if shift <= 0 or abs(wave) < 1e-4:
        return None
    p, q = a + b - 1.0 - r, a - 1.0
    c, s = xd + F.lit(a + b - 1.0), xd + F.lit(shift)
    terms = (F.ceil(F.lit(3 * math.log(1e-16)) / F.log(w)) + 20).cast("int")
    first = F.exp(lgamma(c + 1.0) + lgamma(s) - lgamma(xd + r) - lgamma(xd + b)) / c
    sign = F.when(F.pmod(xd, F.lit(2.0)) == 0, 1.0).otherwise(-1.0)
    size = F.exp(lgamma(c + 1.0) - lgamma(s + 1.0) + s * F.log(w) + (F.lit(2.0 - a - b) - xd) * F.log1p(-w)) / c
    second = sign * size * F.lit(-math.pi / wave * _inverse_gamma(p) * _inverse_gamma(q))
    return first * _hypergeometric(p, q, F.lit(1.0) - s, w, terms) + second * _hypergeometric(
        2.0 - a, r - a - b + 2.0, s + 1.0, w, terms
    )


def _inverse_gamma(v: float) -> float:
    """1 / Gamma(v), which is 0 at 0 and the negative whole numbers."""
    return 0.0 if v <= 0 and v == math.floor(v) else 1.0 / math.gamma(v)


def expected_purchases(x: Column, tx: Column, T: Column, params: Sequence[float], horizon: float) -> Column:
    """Conditional expected purchases in the next ``horizon`` time units.

    Uses Euler's transformation of the Gauss hypergeometric function,
    E = P(alive) * c / (a - 1) * (1 - (1 - z)^(a - 1) * 2F1(a + b - 1 - r, a - 1; c; z))
    with c = a + b + x - 1 and z = t / (alpha + T + t). Its series parameters do
    not grow with x, so very large counts stay finite. It takes as many terms as the
    row's z needs; for long horizons, z near 1, a series in 1 - z stands in.
    """
    r, alpha, a, b = _regularised(params)
    xd = x.cast("double")
    t = F.lit(float(horizon))
    z = t / (F.lit(alpha) + T + t)
    c = F.lit(a + b - 1.0) + xd
    w = (F.lit(alpha) + T) / (F.lit(alpha) + T + t)
    hyp = _hypergeometric(a + b - 1.0 - r, a - 1.0, c, z, _row_terms(z, a + b - 1.0 - r, a - 1.0))
    near_one = _hypergeometric_near_one(xd, w, (r, alpha, a, b))
    if near_one is not None:
        hyp = F.when(z > _FAR, near_one).otherwise(hyp)
    body = c / F.lit(a - 1.0) * (F.lit(1.0) - F.pow(w, F.lit(a - 1.0)) * hyp)
    return F.when(t <= 0, F.lit(0.0)).otherwise(p_alive(x, tx, T, (r, alpha, a, b)) * body)


def gamma_gamma_log_likelihood_frame(df: DataFrame) -> DataFrame:
    """Add ``ll``, the Gamma-Gamma log-likelihood of all buyers with the same purchase count, ``frequency``.

    ``buyers`` is their number; ``log_means`` sums ln m over them and ``log_total`` sums
    ln(v + x m), where m is a buyer's mean spend over x purchases. Parameters are read
    from columns p, q and v.
    """
    p, q, v = (F.col(n) for n in GAMMA_GAMMA_PARAM_NAMES)
    xd, n = F.col("_x"), F.col("buyers")
    base = df.select("*", F.col("frequency").cast("double").alias("_x"))
    lg = with_lgamma(base, {"_lg_pxq": p * xd + q, "_lg_px": p * xd, "_lg_q": q})
    shared = F.col("_lg_pxq") - F.col("_lg_px") - F.col("_lg_q") + q * F.log(v) + p * xd * F.log(xd)
    ll = n * shared + (p * xd - 1.0) * F.col("log_means") - (p * xd + q) * F.col("log_total")
    return lg.select(*df.columns, ll.alias("ll"))


def expected_spend(x: Column, m: Column, params: Sequence[float]) -> Column:
    """Posterior mean spend per purchase: p (v + x m) / (p x + q - 1)."""
    p, q, v = (float(k) for k in params)
    if q <= 1.0:
        raise ValueError("the Gamma-Gamma spend model needs q > 1")
    xd = x.cast("double")
    return F.lit(p) * (F.lit(v) + xd * m) / (F.lit(p) * xd + F.lit(q - 1.0))
