"""Exploratory analysis jobs that compute summary statistics and chart data."""

from pyspark.sql import DataFrame, SparkSession

from gustline.functions.numeric import is_missing
from gustline.functions.sql import extend, comma_join, summarize
from gustline.operators import exploration, profiling
from gustline.operators.order_statistics import QUARTILES
from gustline.operators.table_audit import with_row_share
from gustline.settings import DEFAULTS, Settings
from gustline.sources.tables import read_table

# Maximum rank error of an approximate quartile, as a fraction of the value count.
QUARTILE_RANK_ERROR = 0.01


def describe_scenarios(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each measure's counts, mean, standard deviation, min, max and exact quartiles."""
    scenarios = read_table(spark, data_dir, "stored_scenarios", settings)
    return profiling.describe(scenarios, settings.features.measures)


def missing_patterns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count rows by missing-value pattern. A pattern has a 1 for each null or NaN measure."""
    scenarios = read_table(spark, data_dir, "stored_scenarios", settings)
    missing_flags = comma_join(
        f"if({is_missing(name)}, '1', '0')" for name in settings.features.measures
    )
    patterns = summarize(
        extend(scenarios, missing_pattern=f"concat({missing_flags})"),
        ["missing_pattern"],
        n_rows="count(*)",
        n_layouts="count(DISTINCT layout_id)",
    )
    return with_row_share(patterns, scenarios)


def feature_histograms(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute a histogram of each input with 100 equal-width bins."""
    scenarios = read_table(spark, data_dir, "stored_scenarios", settings)
    return exploration.compute_histograms(scenarios, settings.features.numerical)


def feature_density(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the smooth density curve of each input at 200 points."""
    scenarios = read_table(spark, data_dir, "stored_scenarios", settings)
    return exploration.estimate_densities(scenarios, settings.features.numerical)


def correlation_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute pairwise correlations between all measures."""
    scenarios = read_table(spark, data_dir, "stored_scenarios", settings)
    return exploration.compute_correlations(scenarios, settings.features.measures)


def feature_target_grid(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute a 2D histogram of each input against power."""
    scenarios = read_table(spark, data_dir, "stored_scenarios", settings)
    return exploration.compute_scatter_grids(
        scenarios, settings.features.numerical, settings.features.target
    )


def layout_box_stats(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute box plot statistics of power for every layout."""
    scenarios = read_table(spark, data_dir, "stored_scenarios", settings)
    return profiling.compute_box_plot_stats(scenarios, settings.features.target)


def layout_speed_regression(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Regress power on wind speed per layout, to see how much variance speed alone explains."""
    scenarios = read_table(spark, data_dir, "stored_scenarios", settings)
    return exploration.fit_layout_regressions(
        scenarios, "wind_speed", settings.features.target
    )


def approx_layout_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of turbine power for every layout, in one pass over all readings."""
    readings = read_table(spark, data_dir, "turbine_readings")
    power_values = profiling.select_layout_values(readings, "turbine_power")
    return profiling.estimated_quantiles(
        power_values, ["layout_id"], QUARTILES, QUARTILE_RANK_ERROR
    )
