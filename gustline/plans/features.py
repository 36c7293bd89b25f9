"""Jobs that derive features, validate them per layout, and build the model-ready dataset."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gustline.columns import LABEL_COLUMN, SPLITS
from gustline.functions.sql import double_literal, extend, null_as_false, quoted
from gustline.operators import drift, feature_gate, features, profiling
from gustline.plans.policy import log, fail_or_warn
from gustline.session import run_concurrently
from gustline.settings import DEFAULTS, FeatureSpec, Settings
from gustline.sources.schemas import dataset_schemas
from gustline.sources.scratch import pin, spool
from gustline.sources.store import Output, Table
from gustline.sources.tables import find_table, read_as_stored, read_table

# Maximum rank error of an approximate quartile, as a fraction of the value count.
QUARTILE_RANK_ERROR = 0.001


def dataset_tables(out: Output, spec: FeatureSpec) -> tuple[Table, Table]:
    input_schema, target_schema = dataset_schemas(spec)
    return (
        out.table("model_inputs", input_schema, partition_by="split"),
        out.table("model_targets", target_schema, partition_by="split"),
    )


def write_gate_results(
    verdicts: DataFrame, out: Output, settings: Settings
) -> tuple[DataFrame, int]:
    """Write failure reasons and the `feature_gate` report; return totals and the failed layout count."""
    totals, _ = run_concurrently(
        out.spark,
        lambda: pin(feature_gate.summarize_gate(verdicts, settings)),
        lambda: out.publish(
            "failed_layouts", feature_gate.get_gate_failures(verdicts, settings)
        ),
    )
    split_rows = sorted(totals.collect())
    overall = {
        name: sum(row[name] for row in split_rows)
        for name in totals.drop("split").columns
    }
    if overall["low_variance_layouts"]:
        log.warning(
            "Layouts whose target hardly varies: %d", overall["low_variance_layouts"]
        )
    out.write_report("feature_gate", {**overall, "splits": split_rows})
    return totals, overall["layouts_failed"]


def profile_splits(rows: DataFrame, out: Output, settings: Settings) -> DataFrame:
    """Profile, fingerprint and compare the splits, write `split_profile`, and return the profile."""
    spec = settings.features
    alpha = settings.similarity.alpha
    hash_exprs = profiling.fingerprint_hashes(spec)
    profile_with_hashes, drift_df = run_concurrently(
        out.spark,
        lambda: pin(profiling.profile(rows, ["split"], spec.profiled, **hash_exprs)),
        lambda: drift.compare_splits(rows, spec.profiled, alpha, check_splits=False),
    )
    profile = profile_with_hashes.drop(*hash_exprs)
    fingerprints = set(
        profile_with_hashes.select("split", "n_rows", *hash_exprs).collect()
    )
    has_all_splits = {row["split"] for row in fingerprints}.issuperset(SPLITS)
    drift_results = drift_df.collect() if has_all_splits else []
    alerts = [result for result in drift_results if result.alert_level]
    for alert in alerts:
        log.warning(
            "%(alert_level)s: %(feature)s differs in %(other_split)s", alert.asDict()
        )
    out.write_report(
        "split_profile",
        {
            "fingerprints": sorted(fingerprints),
            "profile": sorted(profile.collect()),
            "similarity": sorted(drift_results),
            "drift_alerts": len(alerts),
        },
    )
    return profile


def write_dataset(
    features_df: DataFrame, verdicts: DataFrame, out: Output, settings: Settings
) -> DataFrame:
    """Write the passing layouts to the input and target tables, and write the `dataset` report.

    Keys are not unique, so `row_id` is the join key between the tables. It is materialized before
    either write, so that a task retry cannot assign different IDs in the two tables.
    """
    spec = settings.features
    prepared_df = features.prepare_model_input(
        feature_gate.get_accepted_rows(features_df, verdicts), spec
    )
    indexed_df = spool(extend(prepared_df, row_id="monotonically_increasing_id()"))
    input_table, target_table = dataset_tables(out, spec)
    shared_columns = ["row_id", *spec.identifiers, "split"]
    _, _, totals = run_concurrently(
        out.spark,
        lambda: input_table.publish(indexed_df.select(*shared_columns, *spec.names)),
        lambda: target_table.publish(indexed_df.select(*shared_columns, LABEL_COLUMN)),
        lambda: feature_gate.summarize_build(verdicts, settings).collect(),
    )
    out.write_report("dataset", {"features": spec.names, "splits": sorted(totals)})
    return indexed_df.drop("row_id")


def _build_feature_table(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    scenarios = read_as_stored(spark, data_dir, "split_scenarios", settings)
    return features.build_feature_table(scenarios, settings.features)


def _load_or_build_features(
    spark: SparkSession, data_dir: str, names: Sequence[str], settings: Settings
) -> DataFrame:
    """Load the first existing upstream table in `names`, or build the features if none exists."""
    table_name = next(
        (name for name in names if find_table(spark, data_dir, name)), None
    )
    if table_name is None:
        return _build_feature_table(spark, data_dir, settings)
    features_df = read_as_stored(spark, data_dir, table_name, settings)
    features.validate_feature_schema(features_df, settings.features)
    return features_df


def build_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Add the derived features to every scenario, and write a feature table partitioned by split."""
    features_df = _build_feature_table(spark, data_dir, settings)
    return Output(spark, out_dir).publish("features", features_df, partition_by="split")


def validate_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    verdicts: DataFrame | None = None,
) -> DataFrame:
    """Write and profile the layouts that pass the feature gate, and return each split's status.

    Validates the output of `build_features` if it exists, and fails on missing or extra columns.
    Pass that table's precomputed `layout_verdicts` as `verdicts` to avoid an extra scan.
    """
    out = Output(spark, out_dir)
    spec = settings.features
    features_df = _load_or_build_features(spark, data_dir, ["features"], settings)
    if verdicts is None:
        verdicts = pin(feature_gate.layout_verdicts(features_df, settings))

    def publish_and_profile() -> DataFrame:
        accepted_df = features.cast_features_to_double(
            feature_gate.get_accepted_rows(features_df, verdicts), spec
        )
        published_df = out.publish(
            "validated_features", accepted_df, partition_by="split"
        )
        return profile_splits(published_df, out, settings)

    profile, (totals, n_failed) = run_concurrently(
        spark, publish_and_profile, lambda: write_gate_results(verdicts, out, settings)
    )
    target_stats = profile.filter(f"feature = {quoted(spec.target)}")
    status_df = extend(
        totals.join(
            target_stats.selectExpr("split", "std_value AS target_std"), "split", "left"
        ),
        target_alert=null_as_false(
            f"target_std < {double_literal(settings.gate.min_target_std)}"
        ),
        status="if(layouts_failed > 0, 'FAIL', 'PASS')",
    )
    status_df = pin(status_df)
    split_rows = sorted(status_df.collect())
    if low_variance_splits := [row["split"] for row in split_rows if row.target_alert]:
        log.critical(
            "The target hardly varies in the whole of: %s",
            ", ".join(low_variance_splits),
        )
    out.write_report("feature_validation", {"splits": split_rows})
    fail_or_warn(n_failed, "Layouts that fail the feature gate", settings)
    return status_df


def build_dataset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    verdicts: DataFrame | None = None,
) -> DataFrame:
    """Write the passing layouts to the input and target tables, in kilowatts and 32-bit floats.

    Reads the output of `validate_features`, falling back to that of `build_features`, if either exists.
    Pass that table's precomputed `layout_verdicts` as `verdicts` to avoid an extra scan.
    """
    features_df = _load_or_build_features(
        spark, data_dir, ["validated_features", "features"], settings
    )
    if verdicts is None:
        verdicts = pin(feature_gate.layout_verdicts(features_df, settings))
    return write_dataset(features_df, verdicts, Output(spark, out_dir), settings)


def dataset_build_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize the data a dataset build keeps and drops and the bytes saved, per split and overall."""
    scenarios = read_table(spark, data_dir, "split_scenarios", settings)
    return feature_gate.summarize_build(
        feature_gate.layout_verdicts(scenarios, settings), settings
    )


def feature_gate_failures(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report all feature gate failure reasons for each layout."""
    scenarios = read_table(spark, data_dir, "split_scenarios", settings)
    return feature_gate.get_gate_failures(
        feature_gate.layout_verdicts(scenarios, settings), settings
    )


def rejected_layout_rows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List all rows of the layouts that fail the feature gate, flagging the invalid rows."""
    scenarios = read_table(spark, data_dir, "split_scenarios", settings)
    return feature_gate.get_rejected_rows(
        scenarios, feature_gate.layout_verdicts(scenarios, settings), settings
    )


def low_variance_layouts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the layouts with low power variance, which provide little training signal."""
    scenarios = read_table(spark, data_dir, "split_scenarios", settings)
    return feature_gate.find_flat_target_layouts(scenarios, settings)


def feature_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile every feature and the target per split: mean, spread, range, missing values and zeros."""
    spec = settings.features
    features_df = features.with_features(
        read_table(spark, data_dir, "split_scenarios", settings), spec
    )
    return profiling.profile(features_df, ["split"], spec.profiled)


def outlier_share(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the outlier share per split and measure, using the 1.5 IQR rule with exact quartiles."""
    scenarios = read_table(spark, data_dir, "split_scenarios", settings)
    return profiling.compute_outlier_shares(
        scenarios, ["split"], settings.features.measures
    ).drop("n_values")


def approx_outlier_share(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the outlier share of all features and the target, using approximate quartiles."""
    spec = settings.features
    features_df = features.with_features(
        read_table(spark, data_dir, "split_scenarios", settings), spec
    )
    return profiling.compute_outlier_shares(
        features_df, ["split"], spec.profiled, QUARTILE_RANK_ERROR
    )
