"""Chi-squared survival function, which neither Spark SQL nor the standard library provides."""

import itertools
import math

CONVERGENCE_TOLERANCE = 1e-15


def chi_square_survival(statistic: float, dof: int) -> float:
    """Return P(X > ``statistic``) for a chi-squared variable X with ``dof`` degrees of freedom.

    This is the regularised upper incomplete gamma function, computed with a power series below the
    mean and a continued fraction above it (Abramowitz and Stegun, 6.5.29 and 6.5.31).
    """
    if dof <= 0 or statistic <= 0:
        return 1.0
    shape, x = dof / 2, statistic / 2
    scale = math.exp(shape * math.log(x) - x - math.lgamma(shape))
    if x < shape + 1:
        return max(0.0, 1 - scale * _lower_gamma_series(shape, x))
    return min(1.0, scale * _upper_gamma_continued_fraction(shape, x))


def _lower_gamma_series(shape: float, x: float) -> float:
    term = partial_sum = 1 / shape
    while term > partial_sum * CONVERGENCE_TOLERANCE:
        shape += 1
        term *= x / shape
        partial_sum += term
    return partial_sum


def _upper_gamma_continued_fraction(shape: float, x: float) -> float:
    delta = fraction = quotient = 1 / (x + 1 - shape)
    for depth in itertools.count(1):
        denominator = x + 2 * depth + 1 - shape
        quotient = 1 / (denominator + depth * (shape - depth) * quotient)
        delta *= denominator * quotient - 1
        fraction += delta
        if abs(delta) <= fraction * CONVERGENCE_TOLERANCE:
            break
    return fraction
