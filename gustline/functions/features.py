"""Derived feature definitions, shared by training and scoring to prevent training-serving skew."""

from collections.abc import Sequence
from typing import NamedTuple

from gustline.errors import SchemaError


class Formula(NamedTuple):
    """A SQL template whose placeholders {0}, {1}, ... take the operands, cast to double."""

    operands: tuple[str, ...]
    template: str


FORMULAS = {
    # Encode direction cyclically, since 359 degrees is close to 1 degree.
    "wind_direction_sin": Formula(("wind_direction",), "sin(radians({0}))"),
    "wind_direction_cos": Formula(("wind_direction",), "cos(radians({0}))"),
    # Thrust scales with the square of wind speed, and power with its cube.
    "wind_speed_squared": Formula(("wind_speed",), "{0} * {0}"),
    "wind_speed_cubed": Formula(("wind_speed",), "{0} * {0} * {0}"),
    "wake_adjusted_wind": Formula(
        ("wind_speed", "turbulence_intensity"), "{0} * (1 - {1})"
    ),
}


def derived_feature_expr(name: str, columns: Sequence[str]) -> str:
    """Build the SQL expression for a derived feature from the available `columns`."""
    formula = FORMULAS.get(name)
    if formula is None:
        raise SchemaError(f"Cannot derive the unknown feature {name!r}")
    missing = [operand for operand in formula.operands if operand not in columns]
    if missing:
        raise SchemaError(
            f"Cannot derive the feature {name!r} without the columns {missing}"
        )
    return formula.template.format(
        *(f"double({operand})" for operand in formula.operands)
    )


def feature_exprs(feature_names: Sequence[str], columns: Sequence[str]) -> list[str]:
    """Return one double expression per feature, in order, deriving any not in `columns`."""
    return [
        f"double({name})" if name in columns else derived_feature_expr(name, columns)
        for name in feature_names
    ]


def get_formulas(feature_names: Sequence[str]) -> dict[str, Formula]:
    """Return the formulas of the derived features in `feature_names`, for change detection."""
    return {name: FORMULAS[name] for name in feature_names if name in FORMULAS}
