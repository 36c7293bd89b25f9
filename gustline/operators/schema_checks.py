"""Checks of column sets and types. They read no rows, so they fail before any work is done."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from gustline.errors import SchemaError

# The stored types that can stand for each declared one.
COMPATIBLE_TYPES = {
    "string": ("string",),
    "bigint": ("tinyint", "smallint", "int", "bigint"),
    "double": ("float", "double"),
}
NUMBER_TYPES = (*COMPATIBLE_TYPES["bigint"], *COMPATIBLE_TYPES["double"])


def require_columns(rows: DataFrame, names: Sequence[str]) -> None:
    absent = sorted(set(names) - set(rows.columns))
    if absent:
        raise SchemaError(f"Required columns are absent: {absent}")


def require_exact_columns(rows: DataFrame, names: Sequence[str]) -> None:
    absent = sorted(set(names) - set(rows.columns))
    extra = sorted(set(rows.columns) - set(names))
    if absent or extra:
        raise SchemaError(
            f"Columns differ from the specification: absent {absent}, extra {extra}"
        )


def mistyped_columns(rows: DataFrame, declared: Mapping[str, str]) -> list[str]:
    """The columns that are not text, integer or floating point as declared."""
    stored = dict(rows.dtypes)
    return [
        name
        for name, kind in declared.items()
        if stored[name] not in COMPATIBLE_TYPES[kind]
    ]


def require_types(
    rows: DataFrame, texts: Sequence[str], numbers: Sequence[str]
) -> None:
    stored = dict(rows.dtypes)
    wrong = [name for name in texts if stored[name] != "string"]
    wrong += [name for name in numbers if stored[name] not in NUMBER_TYPES]
    if wrong:
        found = ", ".join(f"{name} is {stored[name]}" for name in wrong)
        raise SchemaError(f"Columns have the wrong type: {found}")


def common_columns(
    baseline: DataFrame, current: DataFrame, among: Sequence[str]
) -> list[str]:
    """Those of `among` that both tables have, in the order of the baseline."""
    shared = [
        name for name in baseline.columns if name in among and name in current.columns
    ]
    if not shared:
        raise SchemaError("The baseline and the current data have no column to compare")
    return shared
