"""Count distributions as native Spark expressions, so that pricing runs entirely in the JVM.

Each function takes and returns SQL expression strings. Arguments are repeated in the result, so pass
column names or cheap arithmetic.
"""

from __future__ import annotations

# Up to this mean, P(0) does not underflow a normal double, so summation can start from 0.
_MAX_DIRECT_MEAN = 600

# Less than 1e-17 of the probability mass lies beyond this many standard deviations from the mean.
_TAIL_STDDEVS = 9

# Above this count, the Wilson-Hilferty approximation is within 1e-11 of the exact sum, which needs 500,000 terms.
_MAX_SUMMED_COUNT = "1e9"


def poisson_cdf(count: str, mean: str) -> str:
    """Return the Poisson CDF, P(X <= ``count``), for an integer ``count``.

    A non-positive mean puts all probability mass at 0. Null or NaN arguments yield null.
    """
    return _cdf(
        count,
        f"({mean})",
        dispersion="1",
        log_zero=f"-({mean})",
        ratio=f"({mean}) / _n",
    )


def poisson_cdf_with_approximation(count: str, mean: str) -> str:
    """Return ``poisson_cdf``, using the Wilson-Hilferty (1931) approximation for large counts to bound run time."""
    shape = f"({count} + 1D)"
    z_score = f"-3 * sqrt({shape}) * (expm1(log1p(({mean} - {shape}) / {shape}) / 3) + 1 / (9 * {shape}))"
    return f"if({count} <= {_MAX_SUMMED_COUNT}, {poisson_cdf(count, mean)}, {normal_cdf(z_score)})"


def normal_cdf(z_score: str) -> str:
    """Return the standard normal CDF, computed from its power series."""
    series = (
        "aggregate(sequence(401, 3, -2), 1D, (_sum, _n) -> 1 + _sum * _z * _z / _n)"
    )
    clipped = f"least(greatest({z_score}, -{_TAIL_STDDEVS}), {_TAIL_STDDEVS})"
    return f"transform(array({clipped}), _z -> 0.5D + _z * exp(-_z * _z / 2) / sqrt(2 * pi()) * {series})[0]"


def poisson_pmf(count: str, mean: str) -> str:
    """Return the Poisson PMF, P(X = ``count``). ``count`` must be non-negative."""
    return f"if({mean} <= 0, double({count} = 0), exp({count} * ln({mean}) - {mean} - {log_gamma(f'{count} + 1')}))"


def gamma_poisson_cdf(count: str, shape: str, rate: str) -> str:
    """Return the negative binomial CDF: like ``poisson_cdf``, but with a gamma-distributed mean."""
    return _cdf(
        count,
        f"(({shape}) / ({rate}))",
        dispersion=f"(1 + 1 / ({rate}))",
        log_zero=f"-({shape}) * log1p(1 / ({rate}))",
        ratio=f"(({shape}) + (_n - 1)) / (_n * (({rate}) + 1))",
    )


def _cdf(count: str, mean: str, dispersion: str, log_zero: str, ratio: str) -> str:
    """Build a CDF from the recurrence ``ratio`` = P(_n) / P(_n - 1), using Horner's method.

    Only counts near the mean are evaluated, so a placeholder line of 999.5 adds no cost. For large
    means P(0) underflows; the sum then starts in the lower tail and is normalized by the sum of all terms.
    """
    count = f"({count})"
    half_width = f"{_TAIL_STDDEVS} * sqrt({mean} * {dispersion})"
    lower_bound = f"greatest(0, floor({mean} - {half_width}))"
    upper_bound = f"({mean} + {half_width} + 40 * {dispersion})"

    def sum_terms(first: str, last: str) -> str:
        return f"aggregate(sequence(bigint({last}) + 1, {first} + 1, -1L), 0D, (_sum, _n) -> 1 + _sum * {ratio})"

    return f"""CASE
        WHEN isnull({count} + {mean}) OR isnan({count} + {mean}) THEN NULL
        WHEN {count} < 0 THEN 0D
        WHEN {mean} <= 0 OR {count} >= {upper_bound} THEN 1D
        WHEN {mean} <= {_MAX_DIRECT_MEAN} THEN least(1D, exp({log_zero}) * {sum_terms("0L", count)})
        WHEN {count} < {lower_bound} THEN 0D
        ELSE {sum_terms(lower_bound, count)} / {sum_terms(lower_bound, upper_bound)}
    END"""


def log_gamma(value: str) -> str:
    """Return the log-gamma of a positive value, using Stirling's series with the argument shifted by 10."""
    x = f"({value} + 10D)"
    shift_product = " * ".join(f"({value} + {offset}D)" for offset in range(10))
    series = f"(1D / 12 - (1D / 360 - (1D / 1260 - 1 / (1680 * {x} * {x})) / ({x} * {x})) / ({x} * {x})) / {x}"
    return f"(({x} - 0.5D) * ln({x}) - {x} + ln(2 * pi()) / 2 + {series} - ln({shift_product}))"


def digamma(value: str) -> str:
    """Return the digamma function, the derivative of ``log_gamma``."""
    x = f"({value} + 10D)"
    x_squared = f"({x} * {x})"
    shift_sum = " + ".join(f"1 / ({value} + {offset}D)" for offset in range(10))
    series = f"(1D / 12 - (1D / 120 - (1D / 252 - 1 / (240 * {x_squared})) / {x_squared}) / {x_squared}) / {x_squared}"
    return f"(ln({x}) - 0.5D / {x} - {series} - ({shift_sum}))"
