"""Locate and read input tables.

A table `name` resolves to the file or directory `<data_dir>/<name>.<extension>`, falling back to a
table of that name written there by a job, then to one written by a stage of the last run. This lets
one job's output directory serve as the next job's data directory.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from gustline.columns import VERSION_COLUMNS, SCENARIO_KEY
from gustline.errors import SPARK_ERRORS, SourceError
from gustline.functions.statistics import content_digest
from gustline.operators.ranking import latest_per_key
from gustline.settings import DEFAULTS, Settings
from gustline.sources.filesystem import Location
from gustline.sources.schemas import input_schemas
from gustline.sources.store import Output, Table

# Extension -> Spark format and reader options, in order of preference.
FORMATS = {
    "parquet": ("parquet", {}),
    "jsonl": ("json", {"mode": "FAILFAST"}),
    "csv": ("csv", {"mode": "FAILFAST", "header": "true", "enforceSchema": "false"}),
}
JOB_OUTPUT = "job output"

# A stream appends each micro-batch's deduplicated records to this table. If no job has written a
# scenario table, the latest record per key is read from here instead.
STREAMED_SCENARIOS = "current_scenarios"


class Source(NamedTuple):
    path: str
    format: str
    options: dict[str, str]


def find_table(spark: SparkSession, data_dir: str, name: str) -> Source | None:
    location = Location(spark, data_dir)
    for extension, (file_format, options) in FORMATS.items():
        if location.exists(f"{name}.{extension}"):
            return Source(
                f"{data_dir.rstrip('/')}/{name}.{extension}", file_format, options
            )
    out = Output(spark, data_dir)
    stages = (out.read_report("stages") or {}).items()
    for prefix in [
        "",
        *(f"stages/{stage}/{state['fingerprint']}/" for stage, state in stages),
    ]:
        if (table := out.table(prefix + name)).exists():
            return Source(table.path, JOB_OUTPUT, {})
    return (
        find_table(spark, data_dir, STREAMED_SCENARIOS)
        if name == "stored_scenarios"
        else None
    )


def require_table(spark: SparkSession, data_dir: str, name: str) -> Source:
    source = find_table(spark, data_dir, name)
    if source is None:
        raise SourceError(
            f"No table {name} in {data_dir}; looked for .{', .'.join(FORMATS)}"
        )
    return source


def _read(
    spark: SparkSession, source: Source, schema: str | None, settings: Settings
) -> DataFrame:
    if source.format != JOB_OUTPUT:
        return spark.read.load(source.path, source.format, schema, **source.options)
    if not source.path.endswith(f"/{STREAMED_SCENARIOS}"):
        return Table(spark, source.path, schema).read()
    streamed_df = Table(spark, source.path).read()
    latest_df = latest_per_key(
        streamed_df, settings.extraction.primary_key, VERSION_COLUMNS
    )
    return latest_df.selectExpr(
        *SCENARIO_KEY, "0 AS file_no", *settings.extraction.measures
    )


def read_table(
    spark: SparkSession, data_dir: str, name: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read a table with its declared schema."""
    source = require_table(spark, data_dir, name)
    return _read(spark, source, input_schemas(settings)[name], settings)


def read_as_stored(
    spark: SparkSession, data_dir: str, name: str, settings: Settings
) -> DataFrame:
    """Read a table with the schema stored in its files, for jobs that validate it.

    A declared schema would fill missing columns with nulls. Text formats store no types, so they
    still use the declared schema.
    """
    source = require_table(spark, data_dir, name)
    if source.format not in ("parquet", JOB_OUTPUT):
        return read_table(spark, data_dir, name, settings)
    try:
        return _read(spark, source, None, settings)
    except SPARK_ERRORS as error:
        raise SourceError(f"Cannot read {source.path}") from error


def read_stream(
    spark: SparkSession, data_dir: str, names: Sequence[str], settings: Settings
) -> DataFrame:
    """Stream incoming files from one or more tables that share a format and declared schema."""
    sources = [require_table(spark, data_dir, name) for name in names]
    path, file_format, options = sources[0]
    if file_format == JOB_OUTPUT:
        raise SourceError(
            f"A stream cannot follow {path}, whose versions replace each other"
        )
    if any(source.format != file_format for source in sources):
        raise SourceError(f"The tables {list(names)} differ in their format")
    if len(sources) > 1 or Location(spark, path).is_file():
        # A file stream accepts only a single directory or a glob, so use a glob for anything else.
        file_names = ",".join(source.path.rpartition("/")[2] for source in sources)
        path = f"{path.rpartition('/')[0]}/{{{file_names}}}"
    schema = input_schemas(settings)[names[0]]
    return file_stream(spark, settings).load(path, file_format, schema, **options)


def file_stream(spark: SparkSession, settings: Settings) -> DataStreamReader:
    return spark.readStream.options(
        maxFilesPerTrigger=settings.streaming.files_per_batch,
        # By default, Spark skips files more than a week older than the newest one it has seen.
        maxFileAge="36500d",
    )


def table_signature(spark: SparkSession, data_dir: str, name: str) -> str:
    """Hash the paths, sizes and modification times of the table's files without opening them."""
    path = require_table(spark, data_dir, name).path
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return files.selectExpr(
        content_digest(["path", "length", "modificationTime"])
    ).collect()[0][0]


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def spread(
    scan: DataFrame, transform: Callable[[DataFrame], DataFrame] = lambda df: df
) -> DataFrame:
    """Apply `transform`, then repartition across all cores if at least half would be idle.

    Use before expensive per-row work. A large table already has enough splits and is not shuffled.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    df = transform(scan)
    return df if 2 * scan.rdd.getNumPartitions() > cores else df.repartition(cores)


def row_position(scan: DataFrame) -> str:
    """Return a SQL expression that uniquely identifies each row of a file scan, even duplicates."""
    if "row_index" in scan.select("_metadata.*").columns:
        return "struct(_metadata.file_name, _metadata.row_index)"
    return "monotonically_increasing_id()"
