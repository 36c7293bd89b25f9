"""Deduplication, top-k and row numbering without sorting a full table or hot key in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from gustline.functions.sql import extend, comma_join, summarize
from gustline.operators.joins import Summary
from gustline.sources.scratch import pin

# Maximum number of tasks whose partial results are merged in the final top-k step.
MAX_MERGED_TASKS = 1_000


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the row with the highest version per key. Each task shuffles only one row per key."""
    value_columns = [name for name in rows.columns if name not in keys]
    latest_expr = f"max_by(struct({comma_join(value_columns)}), struct({comma_join(version_columns)}))"
    return summarize(rows, keys, latest=latest_expr).selectExpr(
        *(name if name in keys else f"latest.{name}" for name in rows.columns)
    )


def top_k(rows: DataFrame, order: Sequence[str], limit: int, band: str) -> DataFrame:
    """Return the top `limit` rows by `order`, descending. `band` buckets the first sort column.

    A naive top-k merges `limit` rows from every input partition in one task. Counting rows per band
    first reads only that column and gives a selective cutoff. The remaining rows are repartitioned
    into a bounded number of tasks, in case the cutoff band is very large.
    """
    sort_column = order[0]
    bands_df = summarize(
        extend(rows, band=band), ["band"], n="count(*)", start=f"min({sort_column})"
    )
    # Every band has at least one row, so the cumulative sum needs at most `limit` bands.
    top_bands_df = bands_df.orderBy(desc("start")).limit(limit)
    cumulative_df = extend(top_bands_df, ahead="sum(n) OVER (ORDER BY start DESC) - n")
    cutoff = cumulative_df.filter(f"ahead < {limit}").agg(F.min("start")).scalar()
    n_partitions = min(
        MAX_MERGED_TASKS, rows.sparkSession.sparkContext.defaultParallelism
    )
    candidates_df = rows.filter(col(sort_column) >= cutoff).repartition(
        n_partitions, *order
    )
    return candidates_df.orderBy(*map(desc, order)).limit(limit)


def top_k_per_key(
    rows: DataFrame, keys: Sequence[str], order: str, quota: str, band: str
) -> DataFrame:
    """Return exactly the first `quota` rows per key by `order`, adding `place` (rank) and `quota`.

    `order` is an ORDER BY list with no ties. `quota` may reference the keys and `group_rows`.
    `band` must have low cardinality per key and be non-decreasing in sort order. Row counts per
    band show where the quota is reached, and later bands are filtered out before the shuffle. If a
    skewed band leaves many times the quota, rows are first ranked within salted partitions, and
    only the top rows of each are merged in one task.
    """
    key_window = f"PARTITION BY {comma_join(keys)}"
    banded_df = extend(rows, band=band)
    bands_df = extend(
        summarize(banded_df, [*keys, "band"], n="count(*)"),
        ahead=f"sum(n) OVER ({key_window} ORDER BY band) - n",
        group_rows=f"sum(n) OVER ({key_window})",
    )
    cutoffs_df = summarize(
        extend(bands_df, quota=quota).filter("ahead < quota"),
        [*keys, "group_rows", "quota"],
        last_band="max(band)",
        parts="greatest(1, floor(sqrt(sum(n) / quota)))",
    )
    summary = Summary.of(cutoffs_df, keys, is_crowded="bool_or(parts > 1)")
    candidates_df = summary.join_to(banded_df).filter("band <= last_band")
    salted_window = f"{key_window}, pmod(xxhash64({comma_join(rows.columns)}), parts)"
    for window in (
        (salted_window, key_window) if summary.facts["is_crowded"] else (key_window,)
    ):
        ranked_df = extend(
            candidates_df, place=f"row_number() OVER ({window} ORDER BY {order})"
        )
        candidates_df = ranked_df.filter("place <= quota")
    return candidates_df.select(*rows.columns, "place", "quota")


def number_rows(rows: DataFrame, order: Sequence[str]) -> tuple[DataFrame, int]:
    """Add a 1-based row number `place`, sorted by `order`, and also return the total row count.

    Range partitions are sorted in parallel. Only each partition's size and first ID are collected,
    to compute the offsets that convert its IDs to global row numbers.
    """
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    sorted_df = pin(
        extend(
            sorted_df,
            part="spark_partition_id()",
            place="monotonically_increasing_id()",
        )
    )
    partition_stats = summarize(
        sorted_df, ["part"], n="count(*)", start="min(place)"
    ).collect()
    offsets = [0] * (1 + max((stats.part for stats in partition_stats), default=0))
    total_rows = 0
    for stats in sorted(partition_stats):
        offsets[stats.part] = total_rows + 1 - stats.start
        total_rows += stats.n
    offset_expr = f"array({comma_join(f'{offset}L' for offset in offsets)})[part]"
    return extend(sorted_df, place=f"place + {offset_expr}").drop("part"), total_rows
