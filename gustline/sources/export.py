"""Validate that the export files contain the required columns.

With a declared schema, a missing column is read as null, so every row would be quarantined and the
job would still succeed. Files with a null in their first row are flagged as suspect during the
regular scan of the export, and only the footers of those few files are then checked.
"""

from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from gustline.columns import VERSION_COLUMNS, SCENARIO_KEY
from gustline.errors import SchemaError
from gustline.functions.sql import any_of, extend
from gustline.settings import Settings
from gustline.sources.tables import read_table

SUSPECT_FILES_EXPR = "collect_set(doubtful_file)"


def with_doubtful_file(scan: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add `doubtful_file`, set to the path on a Parquet file's first row if any of `names` is null."""
    if "row_index" not in scan.select("_metadata.*").columns:
        return extend(scan, doubtful_file="string(NULL)")
    is_suspect = (
        f"_metadata.row_index = 0 AND {any_of(f'{name} IS NULL' for name in names)}"
    )
    return extend(scan, doubtful_file=f"if({is_suspect}, _metadata.file_path, NULL)")


def required_columns(settings: Settings) -> list[str]:
    """Return the export columns required for extraction."""
    return [*SCENARIO_KEY, *VERSION_COLUMNS, *settings.extraction.sources]


def flag_suspect_files(scan: DataFrame, settings: Settings) -> DataFrame:
    """Add `doubtful_file` to a batch or streaming scan of the export, checking the required columns."""
    return with_doubtful_file(scan, required_columns(settings))


def read_export(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    return flag_suspect_files(
        read_table(spark, data_dir, "raw_scenarios", settings), settings
    )


def require_columns_in_files(
    spark: SparkSession, files: Iterable[str], names: Sequence[str]
) -> None:
    for file in sorted(map(unquote, files)):
        if missing := sorted(set(names) - set(spark.read.parquet(file).columns)):
            raise SchemaError(f"Required columns are absent from {file}: {missing}")
