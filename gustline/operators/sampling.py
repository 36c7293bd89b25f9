"""Exact-size sampling. Random values are seeded hashes, so a retried task selects the same rows."""

from pyspark.sql import DataFrame

from gustline.functions.numeric import (
    round_to_significant_bits,
    row_hash,
    deterministic_uniform,
)
from gustline.functions.sql import extend, summarize
from gustline.operators.joins import join_group_summary
from gustline.operators.ranking import top_k_per_key
from gustline.settings import Similarity
from gustline.sources.scratch import spool

MIN_SAMPLED_LAYOUTS = 3
LAYOUT_SAMPLE_DIVISOR = 10


def _sample_per_group(df: DataFrame, keys: list[str], quota: str) -> DataFrame:
    sampled_df = top_k_per_key(
        df, keys, order="draw", quota=quota, band=round_to_significant_bits("draw", 4)
    )
    return sampled_df.drop("draw", "place")


def sample_rows(df: DataFrame, settings: Similarity) -> DataFrame:
    """Uniformly sample `settings.sample_rows` rows from each split, or all rows if it has fewer.

    The input needs a column that distinguishes duplicate rows, such as the position in the file.
    Only the sampled rows and a few extra candidates are shuffled.
    """
    candidates_df = extend(df, draw=deterministic_uniform(settings.seed, *df.columns))
    return _sample_per_group(
        candidates_df, ["split"], f"{settings.sample_rows}L"
    ).select(df.columns)


def sample_by_layout(df: DataFrame, settings: Similarity) -> DataFrame:
    """Sample a tenth of each split's layouts (at least three), with an equal row quota per layout.

    Sampling depends only on row content, so the result is independent of input order.
    """
    sample_size = settings.sample_rows
    keys = ["split", "layout_id"]
    layouts_df = summarize(df, keys, n_rows="count(*)")
    layout_count_expr = (
        f"greatest({MIN_SAMPLED_LAYOUTS}, group_rows div {LAYOUT_SAMPLE_DIVISOR})"
    )
    quotas_df = _sample_per_group(
        extend(layouts_df, draw=deterministic_uniform(settings.seed, *keys)),
        ["split"],
        quota=f"least(group_rows, {layout_count_expr}, {sample_size})",
    ).selectExpr(
        *keys, "n_rows AS group_rows", f"{sample_size} div quota AS layout_quota"
    )

    # Each duplicate gets its own random value. At most `sample_size` copies of a row can be
    # selected, so generate no more than that and scale their values to the range where the
    # lowest `sample_size` values of all its copies would fall.
    distinct_df = summarize(
        join_group_summary(df, quotas_df, keys),
        [*df.columns, "layout_quota"],
        n="count(*)",
    )
    copies_df = extend(
        distinct_df, copy_no=f"explode(sequence(1, least(n, {sample_size})))"
    )
    random_expr = deterministic_uniform(settings.seed, row_hash(df.columns), "copy_no")
    candidates_df = spool(
        extend(copies_df, draw=f"{random_expr} * least(n, {sample_size}) / n")
    )
    return _sample_per_group(
        candidates_df, [*keys, "layout_quota"], "layout_quota"
    ).select(df.columns)
