"""SQL expressions for aggregates and statistical tests."""

from collections.abc import Callable, Sequence

from gustline.functions.numeric import row_hash
from gustline.functions.sql import comma_join


def is_constant(x: str) -> str:
    """Check whether `x` is constant within a group.

    Compares min and max because merging partial variances introduces rounding error.
    """
    return f"(min({x}) = max({x}))"


def sample_std(x: str) -> str:
    """Aggregate `x` to its sample standard deviation.

    The result is null for fewer than two values, and exactly 0 for a constant of any magnitude.
    """
    return f"if({is_constant(x)} AND count({x}) > 1, 0D, stddev_samp({x}))"


def population_std(x: str) -> str:
    """Aggregate `x` to its population standard deviation.

    The result is null if there are no values, and exactly 0 for a constant of any magnitude.
    """
    return f"if({is_constant(x)}, 0D, stddev_pop({x}))"


def pearson(x: str, y: str) -> str:
    """Aggregate `x` and `y` to their Pearson correlation, or null if either is constant.

    The built-in `corr` fails on constant input in ANSI mode. A column whose squares would
    overflow is scaled down, which does not affect the correlation.
    """

    def guard_overflow(column: str, statistic: Callable[[str], str]) -> str:
        scaled = statistic(f"{column} * 1e-170D")
        return f"if(max(abs(double({column}))) > 1e140D, {scaled}, {statistic(column)})"

    covariance = guard_overflow(
        x, lambda a: guard_overflow(y, lambda b: f"covar_pop({a}, {b})")
    )
    std_product = " * ".join(
        guard_overflow(column, "stddev_pop({})".format) for column in (x, y)
    )
    correlation = f"nanvl(try_divide({covariance}, {std_product}), NULL)"
    has_variance = f"NOT {is_constant(x)} AND NOT {is_constant(y)}"
    return f"if({has_variance}, {correlation} / greatest(1D, abs({correlation})), NULL)"


def ks_p_value(statistic: str, n: str, m: str) -> str:
    """Compute the asymptotic two-sample Kolmogorov-Smirnov p-value, or null for a null statistic.

    When the scaled statistic is below 0.2, the p-value is 1 to twelve decimals and the alternating
    series converges slowly, so the series is skipped.
    """
    x = f"({statistic} * sqrt(try_divide(double({n}) * {m}, {n} + {m})))"
    term = f"pow(-1, k - 1) * exp(-2 * pow(k * {x}, 2))"
    series = f"2 * aggregate(sequence(1, 100), 0D, (total, k) -> total + {term})"
    return f"CASE WHEN {x} < 0.2D THEN 1D WHEN {x} >= 0.2D THEN least(1D, {series}) END"


def content_digest(columns: Sequence[str]) -> str:
    """Aggregate rows to an order-independent, 32-character hex digest.

    Row hashes are summed rather than XORed so that duplicates do not cancel out. Summing in
    16-bit chunks keeps the totals exact up to 10**14 rows.
    """
    sums = [
        f"sum(shiftright({row_hash(columns)}, {shift}) & 65535)"
        for shift in (0, 16, 32, 48)
    ]
    return f"md5(concat_ws(':', count(*), {comma_join(sums)}))"
