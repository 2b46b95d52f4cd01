"""Column expression for the 97.5% quantile of Student's t-distribution, which Spark lacks."""

import math
from functools import cache
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

NORMAL_975 = NormalDist().inv_cdf(0.975)

# Use exact quantiles up to this limit. Above it, a series expansion is accurate to 1e-11.
_MAX_EXACT_DOF = 160


def t_critical_975(dof: Column) -> Column:
    """Return the two-sided 95% critical t-value for integer degrees of freedom >= 1."""
    z, inverse_dof = NORMAL_975, 1 / dof
    # Abramowitz and Stegun, Handbook of Mathematical Functions, 26.7.5.
    terms = [
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
        (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160,
    ]
    series = z + sum(
        term * F.pow(inverse_dof, power) for power, term in enumerate(terms, 1)
    )
    exact = F.lit([_exact_t_critical_975(n) for n in range(1, _MAX_EXACT_DOF + 1)])
    return F.when(
        dof <= _MAX_EXACT_DOF, F.element_at(exact, dof.cast("int"))
    ).otherwise(series)


@cache
def _exact_t_critical_975(dof: int) -> float:
    """Solve P(|T| < t) = 0.95 by bisection on the angle, using the finite sum for integer dof."""
    low, high = 0.0, math.pi / 2
    while low < (angle := (low + high) / 2) < high:
        term, total = math.cos(angle) ** (dof % 2), 0.0
        for power in range(dof % 2, dof - 1, 2):
            total += term
            term *= math.cos(angle) ** 2 * (power + 1) / (power + 2)
        scaled_sum = math.sin(angle) * total
        if (2 * (angle + scaled_sum) / math.pi if dof % 2 else scaled_sum) < 0.95:
            low = angle
        else:
            high = angle
    return math.sqrt(dof) * math.tan(angle)
