"""Validation and aggregation expressions for per-turbine arrays.

Spark interprets lambdas element by element but generates code for `array_min`, `array_max` and
`array_contains`. The checks therefore prefer those built-ins and use lambdas only where needed.
"""

from gustline.functions.numeric import INFINITY, NAN, is_below_min
from gustline.functions.sql import double_literal
from gustline.settings import Limits, require_aggregation


def has_null_or_nan(array: str) -> str:
    """Check whether any element is null or NaN.

    Relies on `array_contains` returning null when the array has a null element and no match.
    """
    return f"({array} IS NOT NULL AND coalesce(array_contains({array}, float('NaN')), true))"


def has_invalid_element(array: str, limits: Limits) -> str:
    """Check whether any element is null, non-finite or out of range."""
    min_expr = f"array_min({array})"
    max_expr = f"array_max({array})"
    too_low = (
        f"{min_expr} = -{INFINITY}"
        if limits.min is None
        else is_below_min(min_expr, limits)
    )
    too_high = (
        f"= {INFINITY}" if limits.max is None else f"> {double_literal(limits.max)}"
    )
    return f"({has_null_or_nan(array)} OR {too_low} OR {max_expr} {too_high})"


def has_non_finite(array: str) -> str:
    return has_invalid_element(array, Limits(name=array))


def count_elements(array: str, condition: str) -> str:
    """Count the elements that satisfy `condition`, which refers to each element as `x`."""
    return f"array_size(filter({array}, x -> {condition}))"


def reduce_array(array: str, aggregation: str) -> str:
    """Compute the sum, mean, max or min as a double, or NaN if any element is null or NaN."""
    require_aggregation(aggregation)
    sum_expr = f"aggregate(CAST({array} AS array<double>), 0D, (total, x) -> total + x)"
    agg_expr = {
        "sum": sum_expr,
        "mean": f"try_divide({sum_expr}, array_size({array}))",
        "max": f"double(array_max({array}))",
        "min": f"double(array_min({array}))",
    }[aggregation]
    return f"if({has_null_or_nan(array)}, {NAN}, {agg_expr})"
