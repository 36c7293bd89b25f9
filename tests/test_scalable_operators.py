"""Compare operators that avoid global sorts or unbounded broadcasts with brute-force results."""

import random

import numpy as np
import pytest

from gustline.functions.numeric import round_to_significant_bits
from gustline.functions.sql import summarize
from gustline.functions.statistics import ks_p_value
from gustline.operators import joins, order_statistics
from gustline.operators.order_statistics import exact_ks_statistics, exact_quantiles
from gustline.operators.ranking import top_k_per_key, top_k, number_rows
from gustline.session import scoped_conf
from gustline.sources.tables import create_local_dataframe
from tests.support import assert_same_table, index_by_key, compute_exact_ks_statistic


def generate_samples(seed: int) -> dict[str, list[float]]:
    rng = random.Random(seed)
    return {
        "single": [3.0],
        "constant": [7.5] * 40,
        "signed": [rng.gauss(0, 1) for _ in range(900)] + [0.0, -0.0],
        "tied": [rng.choice([1.0, 1.0, 1.0 + 1e-9, rng.random()]) for _ in range(900)],
        "narrow": [1e9 + rng.random() for _ in range(900)],
        "adjacent": [1 + rng.randrange(300) * 2.0**-52 for _ in range(900)],
        "vast": [
            rng.choice([-1, 1]) * 10 ** rng.uniform(-320, 307) for _ in range(900)
        ],
    }


@pytest.fixture(params=["small", "large"])
def any_size(request, spark, monkeypatch):
    """Run once normally, and once simulating oversized buckets and non-broadcastable summaries."""
    is_large = request.param == "large"
    if is_large:
        monkeypatch.setattr(order_statistics, "MAX_CELL_ROWS", 5)
        monkeypatch.setattr(joins, "SALTED_GROUPS", 2)
    with scoped_conf(spark, joins.BROADCAST_LIMIT_KEY, -1 if is_large else 10**8):
        yield request.param


@pytest.mark.parametrize("bits", [3, 8, 20, 44])
def test_bucketing_is_monotonic(spark, bits):
    values = sorted(
        x
        for sample in generate_samples(1).values()
        for x in [*sample, 1.7e308, -1.7e308]
    )
    df = create_local_dataframe(spark, [(x,) for x in values], "x double")
    buckets = [
        row[0] for row in df.selectExpr(round_to_significant_bits("x", bits)).collect()
    ]
    assert np.isfinite(buckets).all()
    assert buckets == sorted(buckets)


def test_quantiles_are_exact(spark, any_size):
    groups = generate_samples(2)
    quantiles = {"least": 0.0, "q1": 0.25, "odd": 0.613, "greatest": 1.0}
    rows = [(name, x) for name, sample in groups.items() for x in sample]
    df = create_local_dataframe(spark, rows, "name string, value double")
    actual = index_by_key(exact_quantiles(df, ["name"], quantiles), "name")
    for name, sample in groups.items():
        assert actual[name]["n_values"] == len(sample)
        for column, q in quantiles.items():
            assert actual[name][column] == pytest.approx(
                np.quantile(sample, q), rel=1e-15, abs=0
            )


def test_ks_statistics_are_exact(spark, any_size):
    reference, current = generate_samples(3), generate_samples(4)
    reference |= {"apart": [1.0, 2.0], "alone": [1.0], "same": reference["signed"]}
    current |= {"apart": [3.0], "alone": [], "same": reference["signed"]}
    rows = [(name, x, 1, 0) for name in reference for x in reference[name]]
    rows += [(name, x, 0, 1) for name in current for x in current[name]]
    df = create_local_dataframe(spark, rows, "name string, value double, a int, b int")
    actual = index_by_key(exact_ks_statistics(df, ["name"], "a", ["b"]), "name")
    assert {name: row["b_gap"] for name, row in actual.items()} == {
        name: compute_exact_ks_statistic(reference[name], current[name])
        for name in reference
    }
    assert [actual[name]["b_gap"] for name in ("same", "apart", "alone")] == [
        0,
        1,
        None,
    ]


def test_ks_p_value_matches_reference_values(spark):
    ks_stats = ["0D", "0.5D", "1D", "1.3581D", "50D", "double(NULL)"]
    p_values = (
        spark.range(1)
        .selectExpr(*(ks_p_value(stat, "2", "2") for stat in ks_stats))
        .first()
    )
    assert p_values[:-1] == pytest.approx([1, 0.963945, 0.270000, 0.05, 0], abs=1e-6)
    assert p_values[-1] is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_group_summary_matches_plain_join(spark, any_size, how):
    df = spark.range(3000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 1, id % 50) AS key", "id"
    )
    summary_df = summarize(df, ["key"], group_rows="count(*)").filter("key % 5 > 0")
    joined_df = joins.join_group_summary(df, summary_df, ["key"], how)
    assert_same_table(joined_df, df.join(summary_df, "key", how))
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert ("salt" in plan) == (any_size == "large")


def test_top_k_per_key_is_exact_with_skewed_buckets(spark, any_size):
    df = spark.range(5000).selectExpr(
        "id", "if(id < 4990, id % 2, 2) AS key", "if(id % 50 = 0, id % 7, 3) AS time"
    )
    top_df = top_k_per_key(df, ["key"], "time, id DESC", "60L", band="time").drop(
        "quota"
    )
    row_number_expr = (
        "row_number() OVER (PARTITION BY key ORDER BY time, id DESC) AS place"
    )
    ranked_df = df.selectExpr("*", row_number_expr)
    assert_same_table(top_df, ranked_df.filter("place <= 60"))


@pytest.mark.parametrize("limit", [1, 10, 35, 100, 500])
def test_top_k_returns_latest_rows(spark, limit):
    df = spark.range(100).selectExpr("id div 5 AS time", "id")
    top_df = top_k(df, ["time", "id"], limit, band="time div 2")
    assert sorted(row.id for row in top_df.collect()) == list(range(100))[-limit:]


@pytest.mark.parametrize("n_rows", [0, 1, 4000])
def test_row_numbers_are_consecutive_across_range_partitions(spark, n_rows):
    df = spark.range(n_rows).selectExpr("md5(string(id)) AS name")
    with scoped_conf(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        numbered_df, total = number_rows(df, ["name"])
    assert total == n_rows
    assert [row.place for row in sorted(numbered_df.collect())] == list(
        range(1, n_rows + 1)
    )
