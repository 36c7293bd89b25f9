"""Job output storage: tables with immutable versions, and numbered JSON reports.

Each write goes to a new directory, `<table>/version=<number>-<kind>`, and is committed only once
Spark writes its _SUCCESS marker. As a result, an interrupted job leaves the table unchanged, a
rerun adds no duplicates, a job can read the table it overwrites, and nothing is ever deleted. A
table supports only one writer at a time.

Updates are merge-on-read and write only their own rows. A replace version records its key columns
in its name, and reads filter out older rows with matching keys.
"""

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from gustline.errors import SourceError
from gustline.functions.sql import extend, summarize
from gustline.operators.joins import join_group_summary
from gustline.session import bind_to_session, clone_session
from gustline.sources.filesystem import Location
from gustline.sources.scratch import new_scratch_path

FULL = "full"
REPLACE = "replace"
APPEND = "append"

TABLE_OPTIONS = {
    # Opening files dominates the cost of many small partitions, so use all cores even for few rows.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    # Keep layout IDs such as 0016 as strings.
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
}

# Partition values unusable as directory names are hashed, with the original stored in the files.
HASHED_FOLDER, IN_FULL = "sha256-", "_in_full"

# An empty partitioned write produces no data files to infer the schema from.
EMPTY_SCHEMA_FILE = "_schema.json"


@dataclass(frozen=True)
class Table:
    """A versioned table, optionally partitioned by the string column `partition_by`.

    With `sort_by`, rows are range-partitioned by the partition and sort columns before writing. A
    small partition then gets one or two sorted files, and a large one is split across tasks.
    Reading requires only the path; if `schema` is omitted, it is inferred from the files.
    """

    spark: SparkSession
    path: str
    schema: StructType | str | None = None
    partition_by: str | None = None
    sort_by: tuple[str, ...] = ()
    format: str = "parquet"
    options: dict[str, str] = field(default_factory=lambda: {"compression": "snappy"})

    def publish(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with `rows`. Like `replace` and `append`, return the rows read back."""
        return self._write(rows, FULL)

    def replace(self, rows: DataFrame, by: Sequence[str]) -> DataFrame:
        """Upsert `rows`, replacing all existing rows that match on the key columns `by`."""
        return self._write(rows, "-".join([REPLACE, *by]))

    def append(self, rows: DataFrame) -> DataFrame:
        """Append `rows` atomically."""
        return self._write(rows, APPEND)

    def append_once(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently, skipping it if `batch_id` is already committed."""
        if not self.has_batch(batch_id):
            self._write(rows, f"{APPEND}-{batch_id}")

    def has_batch(self, batch_id: int) -> bool:
        return Location(self.spark, self.path).has_match(
            f"version=*-{APPEND}-{batch_id}/_SUCCESS"
        )

    def exists(self) -> bool:
        return bool(self.versions())

    def versions(self) -> list[str]:
        """Return the active committed versions: the latest full write and all later ones."""
        location = Location(self.spark, self.path)
        active_versions = []
        for name in reversed(self._started_versions(location)):
            if location.exists(f"{name}/_SUCCESS"):
                active_versions.append(name)
                if name.split("-")[1] == FULL:
                    break
        return active_versions[::-1]

    def superseded(self) -> list[str]:
        """Return the paths of versions older than the active ones, which a retention job may delete."""
        oldest_active = min(self.versions(), default="")
        all_versions = self._started_versions(Location(self.spark, self.path))
        return [f"{self.path}/{name}" for name in all_versions if name < oldest_active]

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        versions = self.versions()
        if not versions:
            raise SourceError(f"No finished write in {self.path}")
        schema = (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )
        rows = all_rows = self._load(versions, schema)
        upserts_by_key = {}
        for version in versions[1:]:
            _, mode, *keys = version.split("-")
            if mode == REPLACE:
                upserts_by_key.setdefault(tuple(keys), []).append(
                    version.removeprefix("version=")
                )
        for keys, upsert_versions in upserts_by_key.items():
            upserts = all_rows.filter(col("version").isin(upsert_versions))
            latest_versions = summarize(
                upserts, keys, newest="max(version)", group_rows="count(*)"
            )
            rows = join_group_summary(rows, latest_versions, keys, "left").filter(
                "newest IS NULL OR version >= newest"
            )
            rows = rows.select(all_rows.columns)
        return rows.drop("version")

    def compact(
        self, transform: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> None:
        """If the table has multiple active versions, apply `transform` and rewrite it as one."""
        if len(self.versions()) > 1:
            self.publish(transform(self.read()))

    def next_version_no(self) -> int:
        """Return the next version number. Numbers of uncommitted writes are not reused."""
        all_versions = self._started_versions(Location(self.spark, self.path))
        return (
            int(all_versions[-1].removeprefix("version=").split("-")[0]) + 1
            if all_versions
            else 1
        )

    @staticmethod
    def _started_versions(location: Location) -> list[str]:
        return [name for name in location.names() if name.startswith("version=")]

    def _session(self) -> SparkSession:
        parallelism_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
        cores = self.spark.sparkContext.defaultParallelism
        return clone_session(self.spark, TABLE_OPTIONS | {parallelism_key: cores})

    def _write(self, rows: DataFrame, mode: str) -> DataFrame:
        version = f"version={self.next_version_no():08d}-{mode}"
        partition_cols = [self.partition_by] if self.partition_by else []
        options = {
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
            **self.options,
        }
        output_df = rows
        if self.sort_by:
            output_df = _with_partition_dir_names(
                bind_to_session(rows, self._session()), partition_cols
            )
            output_df = _range_partition_and_sort(
                output_df, [*dict.fromkeys([*partition_cols, *self.sort_by])]
            )
        writer = output_df.write.options(**options).partitionBy(*partition_cols)
        writer.save(f"{self.path}/{version}", self.format)
        version_dir = Location(self.spark, f"{self.path}/{version}")
        if partition_cols and not version_dir.has_match("*=*"):
            version_dir.create_text(EMPTY_SCHEMA_FILE, rows.schema.json())
        return self._load([version], rows.schema).drop("version")

    def _load(self, versions: list[str], schema: StructType | None) -> DataFrame:
        """Load the given versions with a `version` column, leaving the file listing to Spark."""
        paths = [f"{self.path}/{version}" for version in versions]
        location = Location(self.spark, self.path)
        has_hashed_dirs = any(
            location.has_match(f"{version}/*={HASHED_FOLDER}*") for version in versions
        )
        if schema is None and location.exists(f"{versions[0]}/{EMPTY_SCHEMA_FILE}"):
            schema_json = location.read_text(f"{versions[0]}/{EMPTY_SCHEMA_FILE}")
            schema = StructType.fromJson(json.loads(schema_json))
        read_schema = schema
        if schema is not None:
            extra_cols = [
                "version",
                *(name + IN_FULL for name in schema.names if has_hashed_dirs),
            ]
            read_schema = StructType(
                [*schema, *(StructField(name, StringType()) for name in extra_cols)]
            )
        reader = self._session().read.options(basePath=self.path, **self.options)
        rows = bind_to_session(reader.load(paths, self.format, read_schema), self.spark)
        unhashed_cols = {
            c.removesuffix(IN_FULL): c for c in rows.columns if c.endswith(IN_FULL)
        }
        if has_hashed_dirs:
            rows = extend(
                rows,
                **{name: f"coalesce({c}, {name})" for name, c in unhashed_cols.items()},
            )
        if schema is None:
            return rows.drop(*unhashed_cols.values())
        return rows.selectExpr(*schema.names, "version")


def _with_partition_dir_names(
    rows: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Hash long or reserved partition values.

    Escaping can triple a value's length, and directory names are limited to 255 bytes.
    """
    for name in partition_cols:
        is_reserved = (
            f"{name} IN ('', '__HIVE_DEFAULT_PARTITION__') OR contains({name}, char(0))"
        )
        needs_hash = f"octet_length({name}) > 80 OR {is_reserved}"
        rows = extend(
            rows,
            **{
                name + IN_FULL: f"if({needs_hash}, {name}, NULL)",
                name: f"if({needs_hash}, '{HASHED_FOLDER}' || sha2({name}, 256), {name})",
            },
        )
    return rows


def _range_partition_and_sort(rows: DataFrame, sort_cols: list[str]) -> DataFrame:
    """Range-partition and sort rows, breaking ties by input partition ID to spread skewed keys."""
    salted = extend(rows, input_split="spark_partition_id()")
    repartitioned = salted.repartitionByRange(*sort_cols, "input_split")
    return repartitioned.drop("input_split").sortWithinPartitions(*sort_cols)


class Output:
    """A job's output directory. Defaults to a new path in the cluster's shared directory."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/") if path else new_scratch_path(spark, "output")

    def table(
        self, name: str, schema: StructType | str | None = None, **table_kwargs
    ) -> Table:
        return Table(self.spark, f"{self.path}/{name}", schema, **table_kwargs)

    def publish(self, name: str, rows: DataFrame, **table_kwargs) -> DataFrame:
        """Overwrite the table `name` with `rows` and return the rows read back from storage."""
        return self.table(name, rows.schema, **table_kwargs).publish(rows)

    def write_report(self, name: str, report: dict) -> None:
        """Write `reports/<name>/<number>.json`. Earlier reports are retained as job history."""
        location = self._reports(name)
        existing = location.names()
        report_no = int(existing[-1].removesuffix(".json")) + 1 if existing else 1
        text = json.dumps(
            _to_json_safe(report), indent=2, ensure_ascii=False, default=str
        )
        location.create_text(f"{report_no:08d}.json", text + "\n")

    def read_report(self, name: str) -> dict | None:
        """Return the latest report with the given name, or None if there is none."""
        location = self._reports(name)
        file_names = location.names()
        return json.loads(location.read_text(file_names[-1])) if file_names else None

    def _reports(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/reports/{name}")


def _to_json_safe(value: object) -> object:
    """Recursively convert Rows to dicts and non-finite floats to strings for JSON serialization."""
    if isinstance(value, Row):
        value = value.asDict()
    if isinstance(value, dict):
        return {key: _to_json_safe(item) for key, item in value.items()}
    if isinstance(value, list | tuple):
        return [_to_json_safe(item) for item in value]
    if isinstance(value, float) and not math.isfinite(value):
        return str(value)
    return value
