"""Jobs that create and validate the train, validation and test splits."""

from pyspark.sql import DataFrame, SparkSession

from gustline.columns import SPLITS
from gustline.functions.sql import summarize
from gustline.operators import drift, profiling, sampling, splitting
from gustline.operators.features import with_features
from gustline.settings import DEFAULTS, Settings
from gustline.sources.scratch import materialize_with_metrics, pin
from gustline.sources.store import Output
from gustline.sources.tables import read_table, row_position


def split_dataset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Assign each layout to one of the three splits, write them and return the assignments.

    Splitting by layout ensures that models are always evaluated on unseen farm designs.
    """
    stored_df = read_table(spark, data_dir, "stored_scenarios", settings)
    split_df = splitting.with_split(
        stored_df, splitting.deal_layouts(stored_df, settings.split)
    )
    written_df = Output(spark, out_dir).publish(
        "split_scenarios", split_df, partition_by="split"
    )
    return summarize(
        written_df,
        ["layout_id", "split"],
        n_rows="count(*)",
        n_scenarios="count(DISTINCT scenario_id)",
    )


def split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find layouts that appear in multiple splits, since this leakage inflates holdout scores."""
    return splitting.find_split_leakage(read_table(spark, data_dir, "split_scenarios"))


def split_fingerprints(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Hash each split's data and the feature specification so later runs can detect changes."""
    scenarios_df = read_table(spark, data_dir, "split_scenarios", settings)
    return profiling.fingerprints(scenarios_df, settings.features)


def sample_splits(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Draw a bounded, deterministic sample of each split, with equal row counts from a few layouts."""
    scenarios_df = read_table(spark, data_dir, "split_scenarios", settings)
    return sampling.sample_by_layout(scenarios_df, settings.similarity)


def split_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check the full validation and test splits for drift from train, and assign alert levels."""
    scenarios_df = read_table(spark, data_dir, "split_scenarios", settings)
    features_df = with_features(scenarios_df, settings.features)
    return drift.compare_splits(
        features_df, settings.features.profiled, settings.similarity.alpha
    )


def sampled_split_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check for drift between splits, using a uniform sample of each to reduce cost."""
    feature_spec = settings.features
    similarity_config = settings.similarity
    scenarios_df = read_table(spark, data_dir, "split_scenarios", settings)
    indexed_df = scenarios_df.selectExpr(
        "*", f"{row_position(scenarios_df)} AS position"
    )
    sample_df, sample_sizes = materialize_with_metrics(
        pin,
        sampling.sample_rows(indexed_df, similarity_config).drop("position"),
        **{split: f"count_if(split = '{split}')" for split in SPLITS},
    )
    features_df = with_features(sample_df, feature_spec)
    ks_results_df = drift.compare_splits(
        features_df,
        feature_spec.profiled,
        similarity_config.alpha,
        max_rows=sum(sample_sizes.values()),
    )
    return ks_results_df.selectExpr(
        "feature",
        "other_split",
        f"{sample_sizes['train']}L AS train_rows",
        f"if(other_split = 'test', {sample_sizes['test']}L, {sample_sizes['validation']}L) AS other_rows",
        "n_train",
        "n_other",
        "ks_d",
        "p_value",
        "is_similar",
    )
