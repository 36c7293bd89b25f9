"""Convert between one row per scenario, with array columns, and one row per turbine."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, xxhash64

from gustline.columns import CONDITION_COLUMNS, SCENARIO_KEY
from gustline.functions.arrays import reduce_array
from gustline.functions.numeric import is_finite
from gustline.functions.sql import extend, comma_join, summarize, union_all
from gustline.operators.joins import join_group_summary
from gustline.operators.ranking import latest_per_key
from gustline.settings import AGGREGATIONS

# Maps each scenario array column to the corresponding turbine reading column.
TURBINE_COLUMNS = {
    "turbine_power": "turbine_power",
    "turbine_wind_speed": "turbine_wind_speed",
    "yaw_angles": "yaw_angle",
}

# No farm has this many turbines, so a scenario with more readings is skewed by duplicates.
SKEW_THRESHOLD_READINGS = 10_000
# After the 1,000 largest scenarios are deduplicated, no other holds more than 0.1% of the rows.
MAX_SKEWED_SCENARIOS = 1_000


def aggregate_power(
    raw_df: DataFrame, aggregations: Sequence[str] = AGGREGATIONS
) -> DataFrame:
    """Return each raw record's turbine count and one `power_<agg>` column per aggregation."""
    return raw_df.filter("scenario_id IS NOT NULL").selectExpr(
        "record_id",
        *SCENARIO_KEY,
        "bigint(array_size(turbine_power)) AS num_turbines",
        *(
            f"{reduce_array('turbine_power', agg)} AS power_{agg}"
            for agg in aggregations
        ),
    )


def flatten_turbines(raw_df: DataFrame) -> DataFrame:
    """Explode each record's arrays by position, padding shorter or missing arrays with nulls."""
    arrays = comma_join(f"coalesce({name}, array())" for name in TURBINE_COLUMNS)
    exploded_df = raw_df.filter("scenario_id IS NOT NULL").selectExpr(
        "record_id",
        *SCENARIO_KEY,
        f"posexplode(arrays_zip({arrays})) AS (turbine_no, turbine)",
    )
    value_exprs = [
        f"turbine.`{i}` AS {name}" for i, name in enumerate(TURBINE_COLUMNS.values())
    ]
    return exploded_df.selectExpr(
        "record_id", "turbine_no", *SCENARIO_KEY, *value_exprs
    )


def current_readings(readings: DataFrame) -> DataFrame:
    """Return the latest reading for each scenario and turbine."""
    return latest_per_key(
        readings, [*SCENARIO_KEY, "turbine_no"], ["reported_at", "reading_id"]
    )


def _deduplicate_skewed_scenarios(readings: DataFrame) -> DataFrame:
    """Keep only the latest readings of scenarios that would overload a task; leave others unchanged.

    One scan of the keys finds the skewed scenarios. They are identified by a hash, which is compact
    and never null; a hash collision only causes another scenario to be deduplicated too.
    """
    scenario_hash = xxhash64(*SCENARIO_KEY)
    counts = summarize(
        readings.select(scenario_hash.alias("scenario")), ["scenario"], n="count(*)"
    )
    skewed_df = (
        counts.filter(f"n > {SKEW_THRESHOLD_READINGS}")
        .orderBy(desc("n"))
        .limit(MAX_SKEWED_SCENARIOS)
    )
    skewed_hashes = [row.scenario for row in skewed_df.collect()]
    if not skewed_hashes:
        return readings
    is_skewed = scenario_hash.isin(skewed_hashes)
    return union_all(
        readings.filter(~is_skewed), current_readings(readings.filter(is_skewed))
    )


def nest_readings(readings: DataFrame) -> DataFrame:
    """Build one record per scenario, with arrays in turbine order and the latest report id and time.

    Duplicates and corrections are resolved first, so each array has one element per turbine no matter
    how often the scenario was reported. Both steps share a single shuffle by scenario.
    """
    partitioned_df = _deduplicate_skewed_scenarios(readings).repartition(*SCENARIO_KEY)
    condition_aggs = {
        name: f"min_by({name}, if({name} IS NULL, NULL, turbine_no))"
        for name in CONDITION_COLUMNS
    }
    turbine_struct = f"struct(turbine_no, {comma_join(TURBINE_COLUMNS.values())})"
    nested_df = summarize(
        current_readings(partitioned_df),
        SCENARIO_KEY,
        **condition_aggs,
        turbines=f"sort_array(collect_list({turbine_struct}))",
        record_id="max(reading_id)",
        exported_at="max(reported_at)",
    )
    return nested_df.selectExpr(
        "record_id",
        *SCENARIO_KEY,
        "exported_at",
        *CONDITION_COLUMNS,
        "turbines.turbine_no AS turbine_nos",
        *(
            f"turbines.{reading_col} AS {array_col}"
            for array_col, reading_col in TURBINE_COLUMNS.items()
        ),
    )


def flag_incomplete_scenarios(nested_df: DataFrame) -> DataFrame:
    """Add `is_incomplete`: turbine numbers have a gap or stop short of the layout's most common size.

    Such a scenario's power covers only part of the farm, so it would be an incorrect label.
    """
    sized_df = extend(nested_df, size="array_max(turbine_nos) + 1L")
    size_counts = summarize(sized_df, ["layout_id", "size"], n="count(*)")
    mode_expr = "max_by(size, struct(n, size))"
    farm_sizes = summarize(
        size_counts, ["layout_id"], farm_size=mode_expr, group_rows="sum(n)"
    )
    is_incomplete = (
        "turbine_nos[0] != 0 OR array_size(turbine_nos) < greatest(size, farm_size)"
    )
    flagged_df = extend(
        join_group_summary(sized_df, farm_sizes, ["layout_id"]),
        is_incomplete=is_incomplete,
    )
    return flagged_df.select(*nested_df.columns, "is_incomplete")


def scenario_totals(current: DataFrame) -> DataFrame:
    """Aggregate `current_readings` by scenario. Total power is null if any power value is invalid."""
    invalid_count = f"count_if(NOT {is_finite('turbine_power')})"
    return summarize(
        current,
        SCENARIO_KEY,
        num_turbines="count(*)",
        n_bad=invalid_count,
        total_power=f"if({invalid_count} = 0, sum(double(turbine_power)), NULL)",
        last_report="max(reported_at)",
    )
