"""Join rows to their per-group aggregates, handling high key cardinality and data skew."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from gustline.functions.sql import extend
from gustline.sources.scratch import materialize_with_metrics, pin

BROADCAST_LIMIT_KEY = "spark.gustline.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Salting the 1,000 largest groups leaves no unsalted group with more than 0.1% of the rows.
SALTED_GROUPS = 1_000


def row_size_expr(rows: DataFrame) -> str:
    """Build an expression estimating a numeric/string row's size in a broadcast hash table."""
    string_sizes = [
        f"coalesce(octet_length({name}), 0)"
        for name, dtype in rows.dtypes
        if dtype == "string"
    ]
    return " + ".join(
        [f"{16 * len(rows.columns) + 32}L", *(f"2L * {size}" for size in string_sizes)]
    )


@dataclass(frozen=True)
class Summary:
    """Materialized `groups` (one row per key, with a `group_rows` count) and their byte size."""

    groups: DataFrame
    keys: Sequence[str]
    n_bytes: int
    facts: dict = field(default_factory=dict)

    @classmethod
    def of(
        cls, groups_df: DataFrame, keys: Sequence[str], /, **metric_exprs: str
    ) -> "Summary":
        """Materialize and measure the groups, so the join strategy is based on their actual size.

        `metric_exprs` are extra aggregates, computed in the same pass and stored in `facts`.
        """
        size_expr = f"coalesce(sum({row_size_expr(groups_df)}), 0)"
        groups_df, metrics = materialize_with_metrics(
            pin, groups_df, n_bytes=size_expr, **metric_exprs
        )
        return cls(groups_df, keys, metrics.pop("n_bytes"), metrics)

    def join_to(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Use a broadcast join if the summary is small, otherwise a salted sort-merge join."""
        conf = rows.sparkSession.conf
        keys = list(self.keys)
        # Spark only applies dynamic partition pruning if the other side of the join has a filter.
        groups_df = self.groups.filter("group_rows > 0")
        if self.n_bytes <= int(
            conf.get(BROADCAST_LIMIT_KEY, str(DEFAULT_BROADCAST_BYTES))
        ):
            return rows.join(broadcast(groups_df), keys, how)

        n_salts = int(conf.get("spark.sql.shuffle.partitions"))
        largest_groups_df = groups_df.orderBy(desc("group_rows"), *keys).limit(
            SALTED_GROUPS
        )
        hot_keys_df = broadcast(largest_groups_df.selectExpr(*keys, "true AS is_hot"))

        def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
            return extend(df.join(hot_keys_df, keys, "left"), salt=salt_expr).drop(
                "is_hot"
            )

        # Salt by input partition ID rather than row hash, so duplicate rows are distributed too.
        left_df = add_salt(rows, f"if(is_hot, spark_partition_id() % {n_salts}, 0)")
        right_df = add_salt(
            groups_df, f"explode(sequence(0, if(is_hot, {n_salts - 1}, 0)))"
        )
        return left_df.join(right_df.hint("merge"), [*keys, "salt"], how).drop("salt")


def join_group_summary(
    rows: DataFrame, groups_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to `groups_df`, which has one row per key and its row count in `group_rows`."""
    return Summary.of(groups_df, keys).join_to(rows, how)
