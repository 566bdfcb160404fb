"""Maximum-likelihood fits where every evaluation is one Spark aggregation.

The objective is ``-mean(row_log_likelihood) + penalty * sum(theta^2)`` over
positive parameters. The search runs in log-parameters with damped Newton
steps (Levenberg-Marquardt). Each iteration is a single aggregation that
returns the mean log-likelihood at a central finite-difference stencil (the
point, its 2n axis neighbours and 4 corners per parameter pair), from which
the driver forms the gradient and Hessian. Only those sums reach the driver;
the rows stay on the executors, checkpointed once before the search.

The search stops when the next step would move no parameter noticeably, and
reports convergence only if the end point is a strict local minimum (the
Hessian is positive definite), so a fit drifting to a parameter of 0 or
infinity is reported as not converged.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import logging

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger("buyerlens")

LikelihoodFrame = Callable[[DataFrame], DataFrame]
#: From parameter points to the mean log-likelihood of all rows at each.
MeanLikelihoods = Callable[[Sequence[np.ndarray]], Sequence[float]]

# Relative step of the stencil in each parameter.
STENCIL_STEP = 1e-3
# Log-parameters beyond this bound mean the fit is running off.
LOG_BOUND = 25.0
# Smallest Hessian eigenvalue, relative to the largest, of a strict minimum in log-parameters.
MIN_CURVATURE = 1e-8


@dataclass
class FitResult:
    params: list[float]
    objective: float
    converged: bool
    iterations: int
    rows: int
    curvature: list[float] | None = None


def _stencil(n: int, h: float) -> list[np.ndarray]:
    pts = [np.zeros(n)]
    for i in range(n):
        for s in (1.0, -1.0):
            d = np.zeros(n)
            d[i] = s * h
            pts.append(d)
    for i, j in itertools.combinations(range(n), 2):
        for si, sj in ((1, 1), (1, -1), (-1, 1), (-1, -1)):
            d = np.zeros(n)
            d[i] = si * h
            d[j] = sj * h
            pts.append(d)
    return pts


def _derivatives(vals: np.ndarray, n: int, h: float) -> tuple[float, np.ndarray, np.ndarray]:
    f0 = vals[0]
    g = np.zeros(n)
    H = np.zeros((n, n))
    for i in range(n):
        fp, fm = vals[1 + 2 * i], vals[2 + 2 * i]
        g[i] = (fp - fm) / (2 * h)
        H[i, i] = (fp - 2 * f0 + fm) / (h * h)
    k = 1 + 2 * n
    for i, j in itertools.combinations(range(n), 2):
        fpp, fpm, fmp, fmm = vals[k : k + 4]
        H[i, j] = H[j, i] = (fpp - fpm - fmp + fmm) / (4 * h * h)
        k += 4
    return f0, g, H


def parameter_points(thetas: Sequence[np.ndarray], names: Sequence[str]) -> Column:
    """The points as an array of structs with one field per parameter, for ``posexplode``."""
    return F.array(*[F.struct(*[F.lit(float(v)).alias(nm) for nm, v in zip(names, theta)]) for theta in thetas])


def minimise(
    rows: DataFrame, ll_frame: LikelihoodFrame, names: Sequence[str], start: Sequence[float], penalizer: float = 0.0
) -> FitResult:
    """Minimise the penalised mean negative log-likelihood of ``rows`` over positive parameters.

    ``rows`` should already be persisted or checkpointed. ``ll_frame`` adds a
    column ``ll`` with each row's log-likelihood, reading the parameters from
    columns named ``names``. Each step expands every row into the stencil's
    parameter points with ``posexplode`` (no join) and averages ``ll`` per point;
    only one row per point leaves the executors.
    """

    def means(thetas: Sequence[np.ndarray]) -> list[float]:
        expanded = rows.select("*", F.posexplode(parameter_points(thetas, names)).alias("_point", "_theta")).select(
            *rows.columns, "_point", *[F.col(f"_theta.{nm}").alias(nm) for nm in names]
        )
        found = dict(ll_frame(expanded).groupBy("_point").agg(F.avg("ll").alias("m")).collect())
        return [found[i] if found.get(i) is not None else float("nan") for i in range(len(thetas))]

    return minimise_means(means, rows.count(), start, penalizer)


def minimise_means(
    means: MeanLikelihoods,
    count: int,
    start: Sequence[float],
    penalizer: float = 0.0,
    max_iter: int = 200,
    step_tol: float = 1e-5,
) -> FitResult:
    """``minimise`` for ``count`` rows whose mean log-likelihoods ``means`` finds, once a step for the whole stencil."""
    n = len(start)
    h = STENCIL_STEP
    offsets = _stencil(n, h)
    if count == 0:
        return FitResult(list(start), float("nan"), False, 0, 0)

    def evaluate(u: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        thetas = [np.exp(u + d) for d in offsets]
        vals = np.array([-m + penalizer * float(np.sum(theta**2)) for m, theta in zip(means(thetas), thetas)])
        return _derivatives(vals, n, h)

    u = np.log(np.asarray(start, dtype=float))
    f, g, H = evaluate(u)
    lam = 1e-3
    converged = False
    it = 0
    for it in range(1, max_iter + 1):
        if not (math.isfinite(f) and np.all(np.isfinite(g)) and np.all(np.isfinite(H))):
            break
        # Damped Newton step; raise damping until the system is positive definite.
        scale = max(1.0, float(np.max(np.abs(np.diag(H)))))
        while True:
            A = H + lam * scale * np.eye(n)
            try:
                np.linalg.cholesky(A)
                break
            except np.linalg.LinAlgError:
                lam *= 10.0
                if lam > 1e12:
                    break
        d = -np.linalg.solve(A, g)
        norm = float(np.max(np.abs(d)))
        if norm > 2.0:
            d *= 2.0 / norm
        # A short step counts only when it isn't the damping that shortened it.
        lowest = float(np.linalg.eigvalsh((H + H.T) / 2)[0])
        if norm < step_tol and lam * scale <= lowest:
            converged = True
            break
        trial = u + d
        if np.any(np.abs(trial) > LOG_BOUND):
            break
        f_new, g_new, H_new = evaluate(trial)
        log.debug(
            "fit step %d: objective %.12g -> %.12g, damping %.1e, params %s, gradient %s",
            it, f, f_new, lam, np.exp(trial).round(6).tolist(), g.round(9).tolist(),
        )
        if math.isfinite(f_new) and f_new <= f + 1e-14 * abs(f):  # sums differ in their last digits
            u, f, g, H = trial, f_new, g_new, H_new
            lam = max(lam / 10.0, 1e-12)
        else:
            lam *= 10.0
            if lam > 1e12:
                break
    curvature = sorted(float(e) for e in np.linalg.eigvalsh((H + H.T) / 2)) if np.all(np.isfinite(H)) else None
    # Stopping is not enough: the end point must be a strict local minimum. A fit
    # that runs off, or creeps towards a parameter of 0 or infinity, ends where
    # the objective is flat in some direction of the log-parameters.
    if converged and (curvature is None or curvature[0] <= MIN_CURVATURE * max(1.0, curvature[-1])):
        converged = False
    return FitResult([float(v) for v in np.exp(u)], float(f), converged, it, int(count), curvature)
