"""Glue between SQL expression text and the DataFrame API."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def aliased_columns(**expressions: str) -> list[Column]:
    """One column per keyword, for `select`, `groupBy` and `agg`."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def extend(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace one column per keyword."""
    return rows.withColumns({name: expr(sql) for name, sql in expressions.items()})


def with_column_no_inline(rows: DataFrame, name: str, expression: str) -> DataFrame:
    """Add a costly column through a generator, so that no later filter inlines and repeats it."""
    return rows.selectExpr("*", f"explode(array({expression})) AS {name}")


def summarize(rows: DataFrame, keys: Sequence[str], /, **aggregates: str) -> DataFrame:
    """One row per value of `keys`, or a single row without keys, with one column per keyword."""
    return rows.groupBy(*keys).agg(*aliased_columns(**aggregates))


def union_all(*tables: DataFrame) -> DataFrame:
    """All rows of all tables, matched by column name. A column that a table lacks is null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def double_literal(value: float) -> str:
    """A literal of type double. A bare `0.1` would be a decimal."""
    return f"double('{float(value)!r}')"


def quoted(value: str) -> str:
    """A string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def comma_join(expressions: Iterable[str]) -> str:
    return ", ".join(expressions)


def all_of(conditions: Iterable[str]) -> str:
    return (
        "("
        + (" AND ".join(f"({condition})" for condition in conditions) or "true")
        + ")"
    )


def any_of(conditions: Iterable[str]) -> str:
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "false")
        + ")"
    )


def null_as_false(condition: str) -> str:
    """The condition as a flag that is false, not null, where it cannot be decided."""
    return f"coalesce({condition}, false)"


def case_when(cases: Iterable[tuple[str, str]], otherwise: str | None = None) -> str:
    """The label of the first (label, condition) pair whose condition holds."""
    branches = " ".join(
        f"WHEN {condition} THEN {quoted(label)}" for label, condition in cases
    )
    return (
        f"CASE {branches} ELSE {'NULL' if otherwise is None else quoted(otherwise)} END"
    )


def position_in(value: str, choices: Sequence[str]) -> str:
    """The place of a text among `choices`, from 1."""
    return f"array_position(array({comma_join(map(quoted, choices))}), {value})"


def struct_of(fields: Mapping[str, str]) -> str:
    return f"named_struct({comma_join(f'{quoted(name)}, {sql}' for name, sql in fields.items())})"


def explode_records(records: Iterable[Mapping[str, str]]) -> str:
    """A generator that turns each input row into one row per record of expressions."""
    return f"inline(array({comma_join(map(struct_of, records))}))"
