"""Build feature tables and convert them to model input."""

from pyspark.sql import DataFrame

from gustline.columns import LABEL_COLUMN
from gustline.functions.features import derived_feature_expr
from gustline.functions.sql import extend
from gustline.operators.schema_checks import (
    require_columns,
    require_exact_columns,
    require_types,
)
from gustline.settings import FeatureSpec

WATTS_PER_KILOWATT = 1000


def with_features(rows: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Add the derived features in double precision."""
    return extend(
        rows,
        **{name: derived_feature_expr(name, rows.columns) for name in spec.derived},
    )


def build_feature_table(scenarios_df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Validate the input schema and return identifiers, split, measures and derived features."""
    string_columns = [*spec.identifiers, "split"]
    require_columns(scenarios_df, [*string_columns, *spec.measures])
    require_types(scenarios_df, string_columns, spec.measures)
    return with_features(scenarios_df, spec).select(
        *string_columns, *spec.measures, *spec.derived
    )


def validate_feature_schema(features: DataFrame, spec: FeatureSpec) -> None:
    """Raise an error unless the table has exactly the columns in `spec`, with compatible types."""
    string_columns = [*spec.identifiers, "split"]
    require_exact_columns(features, [*string_columns, *spec.profiled])
    require_types(features, string_columns, spec.profiled)


def cast_features_to_double(features: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Cast all numeric columns of the feature table to double."""
    return extend(features, **{name: f"double({name})" for name in spec.profiled})


def prepare_model_input(features: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Select the features in `spec` order and the label in kilowatts, cast to 32-bit floats."""
    validate_feature_schema(features, spec)
    return features.selectExpr(
        *spec.identifiers,
        "split",
        *(f"float(double({name})) AS {name}" for name in spec.names),
        f"float({spec.target} / {WATTS_PER_KILOWATT}) AS {LABEL_COLUMN}",
    )
