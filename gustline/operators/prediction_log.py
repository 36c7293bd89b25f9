"""Build, parse, filter and summarize prediction log entries."""

from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import DataFrame

from gustline.columns import MONITORED_COLUMNS, PREDICTION_COLUMN
from gustline.functions.model import Model
from gustline.functions.numeric import (
    finite_or_null,
    is_whole,
    round_to_significant_bits,
)
from gustline.functions.sql import (
    with_column_no_inline,
    extend,
    aliased_columns,
    quoted,
    summarize,
    union_all,
)
from gustline.functions.strict_json import (
    as_integer,
    as_number,
    as_string,
    as_timestamp,
    document_as_struct,
    parse_json_document,
)
from gustline.operators.ranking import top_k_per_key, top_k
from gustline.operators.scoring import KILOWATTS_PER_MEGAWATT
from gustline.sources.scratch import spool
from gustline.sources.tables import create_local_dataframe

MODEL_VERSION = "coalesce(model_version, 'unknown')"
NEWEST_FIRST = "logged_at DESC, entry_id DESC"

# The weekly monitor runs on Mondays at 02:00 UTC. Hour and week indexes count from this epoch.
FIRST_MONDAY = "TIMESTAMP_NTZ '0001-01-01 02:00:00'"
HOURS_PER_WEEK = 7 * 24
_HOUR = f"((logged_at - {FIRST_MONDAY}) div INTERVAL 1 HOUR)"


def build_log_entries(scored_df: DataFrame, model: Model) -> DataFrame:
    """Convert scored records to log entries with the model version and UTC request timestamp."""
    entries_df = extend(
        scored_df,
        num_turbines="try_cast(num_turbines AS bigint)",
        model_version=quoted(str(model.version_no)),
        timestamp="received_at",
    )
    return entries_df.drop("received_at")


def parse_lines(
    lines_df: DataFrame, whole_turbines: bool = True, origin: bool = False
) -> DataFrame:
    """Parse non-blank lines into typed fields and a `malformed` flag.

    A line is malformed unless it is exactly one JSON object. Fields of the wrong type become null.
    `num_turbines` is parsed as an integer if `whole_turbines` is set, otherwise like the other
    numeric fields. With `origin`, the `request_id` and `record_no` written by scoring are also
    parsed. Supports streaming DataFrames.
    """
    parsed_df = parse_json_document(
        lines_df.filter(r"line_text RLIKE '[^ \\t\\r\\n]'"), "line_text"
    )
    json_keys = [*MONITORED_COLUMNS, "model_version", "timestamp"] + [
        "request_id",
        "record_no",
    ] * origin
    objects_df = with_column_no_inline(
        parsed_df, "object", document_as_struct(json_keys)
    )
    # Callers filter on the timestamp. The other fields are plain columns, decoded only when used.
    timestamped_df = with_column_no_inline(
        objects_df, "logged_at", as_timestamp("object.timestamp")
    )
    fields = {
        **{name: as_number(f"object.{name}") for name in MONITORED_COLUMNS},
        "model_version": as_string("object.model_version"),
        "logged_at": "logged_at",
    }
    if whole_turbines:
        fields["num_turbines"] = as_integer("object.num_turbines")
    if origin:
        fields["request_id"] = as_string("object.request_id")
        fields["record_no"] = as_integer("object.record_no")
    return timestamped_df.select(
        *lines_df.columns, *aliased_columns(malformed="object IS NULL", **fields)
    )


def get_last_lines(lines_df: DataFrame, limit: int) -> DataFrame:
    return top_k(
        lines_df, ["line_no"], limit, band=round_to_significant_bits("line_no", 16)
    )


def get_latest_entries(
    log_df: DataFrame, limit: int, tiebreakers: Sequence[str] = ("entry_id",)
) -> DataFrame:
    """Return the latest `limit` entries by event time (`logged_at`) rather than ingestion time."""
    return top_k(log_df, ["logged_at", *tiebreakers], limit, band=_HOUR)


def build_weekly_windows(log_df: DataFrame, window_size: int) -> DataFrame:
    """Return the latest `window_size` entries logged before each weekly `run_at`.

    An entry can only appear in a window if it is among the latest of its own week, so each week is
    reduced to those entries first. The log is scanned twice, regardless of the number of runs.
    """
    by_week_df = extend(
        with_column_no_inline(log_df, "hour", _HOUR), week=f"hour div {HOURS_PER_WEEK}"
    )
    latest_df = spool(
        top_k_per_key(
            by_week_df, ["week"], NEWEST_FIRST, f"{window_size}L", band="-hour"
        )
    )
    week_sizes = dict(latest_df.groupBy("week").count().collect())
    quotas_df = create_local_dataframe(
        log_df.sparkSession,
        _compute_weekly_quotas(week_sizes, window_size),
        "run bigint, week bigint, needed bigint",
    )
    windows_df = latest_df.join(quotas_df, "week").filter("place <= needed")
    return windows_df.selectExpr(
        f"{FIRST_MONDAY} + run * INTERVAL 7 DAYS AS run_at", *log_df.columns
    )


def _compute_weekly_quotas(
    week_sizes: dict[int, int], window_size: int
) -> list[tuple[int, int, int]]:
    """Return (run, week, quota) tuples, looking back over earlier weeks to fill each window."""
    quotas, weeks = [], sorted(week_sizes)
    for run in range(weeks[0] + 1, weeks[-1] + 2) if weeks else ():
        remaining = window_size
        for week in reversed(weeks[: bisect_left(weeks, run)]):
            quotas.append((run, week, remaining))
            remaining -= week_sizes[week]
            if remaining <= 0:
                break
    return quotas


def summarize_daily_output(live_df: DataFrame, archive_df: DataFrame) -> DataFrame:
    """Aggregate predicted output by day and model version over the parsed live log and archive."""
    columns = ["logged_at", "model_version", "num_turbines", PREDICTION_COLUMN]
    entries_df = union_all(
        live_df.filter("logged_at IS NOT NULL").selectExpr(*columns, "true AS is_live"),
        archive_df.selectExpr(*columns, "false AS is_live"),
    )
    kilowatts = finite_or_null(PREDICTION_COLUMN)
    has_valid_turbine_count = (
        f"num_turbines > 0 AND {is_whole(finite_or_null('num_turbines'))}"
    )
    return summarize(
        extend(entries_df, log_date="date(logged_at)", model_version=MODEL_VERSION),
        ["log_date", "model_version"],
        n_entries="count(*)",
        n_live="count_if(is_live)",
        n_zero=f"count_if({PREDICTION_COLUMN} = 0)",
        mean_mw=f"avg({kilowatts} / {KILOWATTS_PER_MEGAWATT})",
        mean_kw_per_turbine=f"avg(if({has_valid_turbine_count}, {kilowatts} / num_turbines, NULL))",
    )


def summarize_archive_by_day(archive_df: DataFrame) -> DataFrame:
    """Compute daily entry count, line range and total output. Assumes IDs are line numbers."""
    return summarize(
        extend(archive_df, log_date="date(logged_at)"),
        ["log_date"],
        n_entries="count(*)",
        first_line="min(entry_id)",
        last_line="max(entry_id)",
        total_kw=f"sum({finite_or_null(PREDICTION_COLUMN)})",
    )
