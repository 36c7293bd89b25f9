"""Read and write the prediction log, stored as append-only JSON Lines files."""

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc

from gustline.columns import CONDITION_COLUMNS, PREDICTION_COLUMN
from gustline.errors import SourceError
from gustline.functions.sql import extend, comma_join, summarize
from gustline.operators.joins import join_group_summary
from gustline.settings import Settings
from gustline.sources.filesystem import Location
from gustline.sources.scratch import materialize_with_metrics, pin, spool
from gustline.sources.store import Output
from gustline.sources.tables import (
    file_stream,
    find_table,
    read_stream,
    read_table,
    spread,
)

LOG_NAME = "predictions.jsonl"
# The log of the scoring stream. A file sink requires a dedicated directory.
LIVE_LOG = f"live/{LOG_NAME}"

ENTRY_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
ENTRY_SCHEMA = comma_join(
    [
        "request_id string, record_no int",
        *(f"{name} double" for name in CONDITION_COLUMNS),
        f"num_turbines bigint, {PREDICTION_COLUMN} double, model_version string, timestamp timestamp_ntz",
    ]
)

_BLOCK_KEYS = ["file", "block_start"]
_BLOCK_ORDER = "ORDER BY written, file, block_start"


def served_log_path(out: Output) -> str:
    return f"{out.path}/{LOG_NAME}"


def append_entries(entries: DataFrame, path: str) -> None:
    """Append the entries that are not already in the log, ordered by request time."""
    spark = entries.sparkSession
    join_keys = ["request_id", "record_no"]
    if Location(spark, path).exists():
        existing = spark.read.json(path, "request_id string, record_no int")
        entries = entries.join(existing, join_keys, "left_anti")
    entries.orderBy("timestamp", *join_keys).write.options(**ENTRY_OPTIONS).json(
        path, mode="append"
    )


def read_entries(spark: SparkSession, path: str) -> DataFrame:
    """Read a log written by this library as typed rows."""
    return spark.read.options(**ENTRY_OPTIONS).json(path, ENTRY_SCHEMA, mode="FAILFAST")


def _find_log_path(spark: SparkSession, data_dir: str) -> str:
    for name in (LOG_NAME, LIVE_LOG):
        if Location(spark, data_dir).exists(name):
            return f"{data_dir.rstrip('/')}/{name}"
    raise SourceError(f"Neither a table log_lines nor {LOG_NAME} in {data_dir}")


def read_log_lines(
    spark: SparkSession, data_dir: str, at_least: int | None = None
) -> DataFrame:
    """Read the live log as `line_no` and `line_text`, from the `log_lines` table or the log files.

    If `at_least` is set, lines older than the latest `at_least` lines may be skipped.
    """
    if find_table(spark, data_dir, "log_lines"):
        return spread(read_table(spark, data_dir, "log_lines"))
    return read_numbered_lines(spark, _find_log_path(spark, data_dir), at_least)


def stream_log_lines(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Stream the live log. A stream cannot number a file's lines, so they get a random `line_no`."""
    if find_table(spark, data_dir, "log_lines"):
        return read_stream(spark, data_dir, ["log_lines"], settings)
    lines = file_stream(spark, settings).text(
        _find_log_path(spark, data_dir), lineSep="\n"
    )
    return lines.selectExpr("xxhash64(uuid()) AS line_no", "value AS line_text")


def read_numbered_lines(
    spark: SparkSession, path: str, at_least: int | None = None
) -> DataFrame:
    """Read a text file or directory, numbering lines from 1 across files from oldest to newest.

    Each task numbers the lines in its own blocks, and cumulative block sizes provide the offsets,
    which avoids sorting the lines. If `at_least` is set, only the trailing blocks that cover that
    many lines are numbered, and older files are opened only until enough lines are found.
    """
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block_start",
        "_metadata.file_modification_time AS modified",
        "value AS line_text",
    )
    if at_least:
        lines = _tail(lines, spark.read.load(path, "binaryFile"), at_least)
    lines = spool(extend(lines, place="monotonically_increasing_id()"))
    offset_expr = f"sum(n) OVER ({_BLOCK_ORDER}) - n + 1 - start AS shift"
    offsets = _summarize_blocks(lines, start="min(place)").selectExpr(
        *_BLOCK_KEYS, offset_expr, "n AS group_rows"
    )
    return join_group_summary(lines, offsets, _BLOCK_KEYS).selectExpr(
        "place + shift AS line_no", "line_text"
    )


def _write_batch_id(path_col: str) -> str:
    """Return SQL that identifies a file's batch write by stripping the part number from its path."""
    return f"regexp_replace({path_col}, '/part-[0-9]+-(?=[^/]*$)', '/')"


def _summarize_blocks(lines: DataFrame, **aggregates: str) -> DataFrame:
    """Count lines per block. Part files finish in any order, so `written` is a write's earliest mtime."""
    blocks = summarize(lines, [*_BLOCK_KEYS, "modified"], n="count(*)", **aggregates)
    return extend(
        blocks, written=f"min(modified) OVER (PARTITION BY {_write_batch_id('file')})"
    )


def _tail(lines: DataFrame, files: DataFrame, n_lines: int) -> DataFrame:
    """Return all lines in the trailing blocks that cover the last `n_lines` lines."""
    writes = extend(
        files, write=_write_batch_id("path"), micros="unix_micros(modificationTime)"
    )
    writes = summarize(writes, ["write"], micros="min(micros)").orderBy(desc("micros"))
    for n_writes in (4**exponent for exponent in count()):
        cutoff_micros, n_found = (
            writes.limit(n_writes).selectExpr("min(micros)", "count(*)").first()
        )
        # Spark pushes this filter down to the file listing, so older files are not opened.
        recent_lines = lines.filter(
            f"modified >= timestamp_micros({cutoff_micros or 0})"
        )
        blocks, metrics = materialize_with_metrics(
            pin, _summarize_blocks(recent_lines), n="coalesce(sum(n), 0)"
        )
        if metrics["n"] >= n_lines or n_found < n_writes:
            blocks = extend(
                blocks, later=f"{metrics['n']} - sum(n) OVER ({_BLOCK_ORDER})"
            )
            tail_blocks = blocks.filter(f"later < {n_lines}").select(_BLOCK_KEYS)
            # Every block has at least one line, so at most `n_lines` rows are broadcast.
            return recent_lines.join(broadcast(tail_blocks), _BLOCK_KEYS, "left_semi")
