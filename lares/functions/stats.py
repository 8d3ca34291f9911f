"""Scalar distribution helpers evaluated once on the driver (not per row)."""

from __future__ import annotations

import math


def student_t_cdf(t: float, df: float) -> float:
    """Student t distribution function, by Simpson integration of the density."""
    if df <= 0:
        raise ValueError("degrees of freedom must be positive")
    if t == 0:
        return 0.5
    x_end = abs(t)
    log_c = math.lgamma((df + 1) / 2) - math.lgamma(df / 2) - 0.5 * math.log(df * math.pi)
    steps = 4000
    h = x_end / steps

    def dens(x: float) -> float:
        return math.exp(log_c - (df + 1) / 2 * math.log1p(x * x / df))

    total = dens(0.0) + dens(x_end)
    for i in range(1, steps):
        total += (4 if i % 2 else 2) * dens(i * h)
    area = total * h / 3
    return 0.5 + area if t > 0 else 0.5 - area


def student_t_quantile(p: float, df: float) -> float:
    """Quantile of the Student t distribution (bisection on the distribution function)."""
    if not 0 < p < 1:
        raise ValueError("p must lie in (0, 1)")
    if p < 0.5:
        return -student_t_quantile(1 - p, df)
    lo, hi = 0.0, 1.0
    while student_t_cdf(hi, df) < p:
        hi *= 2
    for _ in range(80):
        mid = (lo + hi) / 2
        if student_t_cdf(mid, df) < p:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2
