"""Helpers for unpivoting columns into rows, so all features are processed in a single pass.

In long format, a feature is identified by `feature_no`, its index in the column list. The index
is much cheaper to hash and shuffle than the `feature` name used in results.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from gustline.functions.numeric import is_finite
from gustline.functions.sql import (
    comma_join,
    aliased_columns,
    position_in,
    quoted,
    explode_records,
    summarize,
    union_all,
)


def melt(
    rows: DataFrame, id_columns: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per input row and column, with `feature_no` and `value` as a double."""
    values = comma_join(f"double({name})" for name in columns)
    return rows.selectExpr(
        *id_columns, f"posexplode(array({values})) AS (feature_no, value)"
    )


def melt_finite(
    rows: DataFrame, id_columns: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot with `melt`, dropping null, NaN and infinite values."""
    return melt(rows, id_columns, columns).filter(is_finite("value"))


def feature_name_expr(index_expr: str, columns: Sequence[str]) -> str:
    return f"array({comma_join(map(quoted, columns))})[{index_expr}]"


def feature_numbers_to_names(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the `feature_no` index with the `feature` name."""
    name_expr = f"{feature_name_expr('feature_no', columns)} AS feature"
    return rows.selectExpr(
        *(name_expr if column == "feature_no" else column for column in rows.columns)
    )


def feature_names_to_numbers(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the `feature` name with the `feature_no` index."""
    index_expr = f"int({position_in('feature', columns)} - 1) AS feature_no"
    return rows.selectExpr(
        *(index_expr if column == "feature" else column for column in rows.columns)
    )


def column_statistics(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    statistics: Callable[[str], dict[str, str]],
    **group_aggs: str,
) -> DataFrame:
    """Compute the `statistics` aggregates for each column, returning one row per key and `feature`.

    All columns are aggregated in wide format, and only the results are unpivoted. The
    `group_aggs` are repeated on every row of their key. Supports streaming DataFrames.
    """
    agg_exprs, records = dict(group_aggs), []
    for column in columns:
        column_aggs = statistics(column)
        agg_exprs |= {f"{column}__{name}": sql for name, sql in column_aggs.items()}
        records.append(
            {"feature": quoted(column)} | {n: f"{column}__{n}" for n in column_aggs}
        )
    return summarize(rows, keys, **agg_exprs).selectExpr(
        *keys, explode_records(records), *group_aggs
    )


def join_feature_stats(
    rows: DataFrame, stats_df: DataFrame, how: str = "inner", keys: Sequence[str] = ()
) -> DataFrame:
    """Join per-feature statistics, which are small enough to broadcast.

    Any additional join `keys` must have a low cardinality that does not grow with the data.
    """
    feature_key = "feature" if "feature" in stats_df.columns else "feature_no"
    return rows.join(broadcast(stats_df), [*keys, feature_key], how)


def add_placeholder_row(rows: DataFrame, /, **values: str) -> DataFrame:
    """Append a placeholder row that keeps an empty group in a report without affecting its totals."""
    return union_all(
        rows,
        rows.sparkSession.range(1, numPartitions=1).select(*aliased_columns(**values)),
    )
