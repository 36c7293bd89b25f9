"""Numeric expressions with explicit handling of null, NaN and infinity.

Spark sorts NaN above every number and propagates it through sums, so range checks and statistics
must be explicit about which values they include.
"""

from collections.abc import Sequence

from gustline.functions.sql import all_of, double_literal, null_as_false, comma_join
from gustline.settings import Limits

INFINITY = "double('Infinity')"
NAN = "double('NaN')"
DOUBLE_BITS = 53


def is_finite(x: str) -> str:
    return null_as_false(f"abs(double({x})) < {INFINITY}")


def all_finite(columns: Sequence[str]) -> str:
    return all_of(map(is_finite, columns))


def is_infinite(x: str) -> str:
    return null_as_false(f"abs(double({x})) = {INFINITY}")


def is_missing(x: str) -> str:
    return f"({x} IS NULL OR isnan({x}))"


def is_whole(x: str) -> str:
    return f"({x} = rint({x}))"


def finite_or_null(x: str) -> str:
    """Cast finite values to double and replace the rest with null, so aggregates skip them."""
    return f"if({is_finite(x)}, double({x}), NULL)"


def is_below_min(x: str, limits: Limits) -> str:
    if limits.min is None:
        return "false"
    return f"({x} {'<=' if limits.exclusive_min else '<'} {double_literal(limits.min)})"


def is_above_max(x: str, limits: Limits) -> str:
    if limits.max is None:
        return "false"
    return f"({x} > {double_literal(limits.max)} AND NOT isnan({x}))"


def is_out_of_range(x: str, limits: Limits) -> str:
    """Check whether `x` is out of range. Can be true for infinity, but never for null or NaN."""
    return null_as_false(f"{is_below_min(x, limits)} OR {is_above_max(x, limits)}")


def is_finite_in_range(x: str, limits: Limits) -> str:
    """Check whether `x` is finite and within `limits`."""
    return f"({is_finite(x)} AND NOT {is_out_of_range(x, limits)})"


def clamp_non_negative(x: str) -> str:
    """Replace negative, NaN and null values with 0."""
    return f"if({x} > 0 AND NOT isnan({x}), {x}, 0D)"


def round_two_decimals(x: str) -> str:
    """Round the exact binary value half to even, avoiding the per-row BigDecimal of `bround`.

    Scaling can create a false tie: 2.675 is stored as slightly less, yet multiplying by 100 gives
    267.5. Ties are broken by the product's rounding error, recovered by splitting `x` into high
    and low parts.
    """
    scaled = f"({x} * 100)"
    high_part = f"double(float({x}))"
    rounding_error = f"({high_part} * 100 - {scaled}) + ({x} - {high_part}) * 100"
    tie_breaker = (
        f"if(abs({scaled} - rint({scaled})) = 0.5D, sign({rounding_error}) / 4, 0D)"
    )
    return f"if(abs({x}) < 1e13, rint({scaled} + {tie_breaker}) / 100, {x})"


def round_to_significant_bits(x: str, bits: int) -> str:
    """Compute a bucket key that is non-decreasing in `x` and needs no data statistics.

    Veltkamp splitting rounds `x` to `bits` significant bits, so each doubling of `x` spans
    2**(bits-1) buckets. Scaling by a power of two first prevents the product from overflowing.
    """
    if bits >= DOUBLE_BITS:
        return f"double({x})"
    scaled = f"(double({x}) * {double_literal(2.0**-DOUBLE_BITS)})"
    product = f"({scaled} * {double_literal(2 ** (DOUBLE_BITS - bits) + 1)})"
    return f"({product} - ({product} - {scaled}))"


def histogram_lower_bound(x: str) -> str:
    """Aggregate `x` to its histogram's lower bound. A constant column gets a range of width 1."""
    return f"min({x}) - if(min({x}) = max({x}), 0.5D, 0D)"


def histogram_upper_bound(x: str) -> str:
    """Aggregate `x` to its histogram's upper bound."""
    return f"max({x}) + if(min({x}) = max({x}), 0.5D, 0D)"


def bin_index(x: str, low: str, high: str, n_bins: int) -> str:
    """Return the zero-based equal-width bin index of `x`. The last bin includes its upper edge."""
    return f"int(least({n_bins - 1}, floor(try_divide({n_bins} * ({x} - {low}), {high} - {low}))))"


def row_hash(columns: Sequence[str]) -> str:
    """Compute a 64-bit hash of the columns, including null flags because xxhash64 skips nulls."""
    return f"xxhash64({comma_join(f'{name}, {name} IS NULL' for name in columns)})"


def deterministic_uniform(seed: int, *keys: str) -> str:
    """Hash the seed and keys to a uniform value in [0, 1) that is stable across retries."""
    bits = (
        f"shiftrightunsigned(xxhash64({seed}L, {comma_join(keys)}), {64 - DOUBLE_BITS})"
    )
    return f"({bits} * {double_literal(2.0**-DOUBLE_BITS)})"
