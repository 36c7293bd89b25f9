"""Parsing, validation and scoring of prediction requests."""

from http import HTTPStatus

from pyspark.sql import DataFrame

from gustline.columns import INPUT_COLUMNS, PREDICTION_COLUMN
from gustline.functions.model import Model
from gustline.functions.numeric import is_finite, is_out_of_range, is_whole
from gustline.functions.sql import (
    all_of,
    with_column_no_inline,
    extend,
    case_when,
    comma_join,
    quoted,
    explode_records,
    struct_of,
    summarize,
)
from gustline.functions.strict_json import (
    as_lenient_number,
    document_as_struct,
    document_as_struct_array,
    is_missing,
    parse_json_document,
)
from gustline.operators.scoring import score
from gustline.settings import Limits, Serving

REQUEST_COLUMNS = ("request_id", "received_at")
SINGLE, BATCH = "/predict", "/predict_batch"
ACCEPTED = HTTPStatus.OK.value
BAD_BATCH_SIZE = HTTPStatus.BAD_REQUEST.value
INVALID_BODY = HTTPStatus.UNPROCESSABLE_ENTITY.value


def _violation_reason(
    value_expr: str, limits: Limits, missing_expr: str | None = None
) -> str:
    """Return a SQL expression for the first rule an input violates, or null if it is valid.

    `value_expr` evaluates to null for non-numeric input.
    """
    rules = [
        ("missing", missing_expr or f"{value_expr} IS NULL"),
        ("not_a_number", f"NOT {is_finite(value_expr)}"),
    ]
    if limits.name == "num_turbines":
        rules.append(("not_whole", f"NOT {is_whole(value_expr)}"))
    return case_when([*rules, ("out_of_range", is_out_of_range(value_expr, limits))])


def _is_valid(settings: Serving, prefix: str = "") -> str:
    return all_of(
        f"{_violation_reason(prefix + limits.name, limits)} IS NULL"
        for limits in settings.inputs
    )


def valid_inputs(df: DataFrame, settings: Serving) -> DataFrame:
    """Return the rows of a typed DataFrame that pass the service's input validation."""
    return df.filter(_is_valid(settings))


def invalid_inputs(df: DataFrame, settings: Serving) -> DataFrame:
    """Return the rows that fail input validation, with their `violations` as 'field:reason'."""
    violations = comma_join(
        f"'{limits.name}:' || {_violation_reason(limits.name, limits)}"
        for limits in settings.inputs
    )
    invalid_df = df.filter(f"NOT {_is_valid(settings)}")
    return extend(invalid_df, violations=f"array_compact(array({violations}))")


def distinct_calls(requests: DataFrame) -> DataFrame:
    """Deduplicate requests before parsing, which costs far more per byte than this shuffle."""
    return requests.select(*REQUEST_COLUMNS, "endpoint", "body").distinct()


def _parse_records(requests: DataFrame) -> DataFrame:
    """Parse the JSON body of each prediction request into a `records` array.

    The array is null for a malformed body, and an element is null if it is not a JSON object.
    """
    documents_df = parse_json_document(
        requests.filter(f"endpoint IN ('{SINGLE}', '{BATCH}')"), "body"
    )
    batch_expr = document_as_struct_array(INPUT_COLUMNS)
    single_expr = f"array({document_as_struct(INPUT_COLUMNS)})"
    parsed_df = with_column_no_inline(
        documents_df,
        "records",
        f"if(endpoint = '{BATCH}', {batch_expr}, {single_expr})",
    )
    is_malformed_single = f"endpoint = '{SINGLE}' AND get(records, 0) IS NULL"
    parsed_df = extend(parsed_df, records=f"if({is_malformed_single}, NULL, records)")
    return parsed_df.drop("endpoint", "body", "document")


def find_request_violations(requests: DataFrame, settings: Serving) -> DataFrame:
    """Return one row per validation error in the output of `distinct_calls`."""
    records_df = _parse_records(requests).selectExpr(
        "request_id",
        "records IS NULL AS bad_body",
        "posexplode_outer(records) AS (position, record)",
    )
    reason_exprs = {
        "body": "if(bad_body, 'malformed', NULL)",
        "record": "if(position IS NOT NULL AND record IS NULL, 'malformed', NULL)",
    }
    for limits in settings.inputs:
        violation_expr = _violation_reason(
            limits.name, limits, is_missing(f"record.{limits.name}")
        )
        reason_exprs[limits.name] = f"if(record IS NULL, NULL, {violation_expr})"
    inputs_df = extend(
        records_df,
        **{name: as_lenient_number(f"record.{name}") for name in INPUT_COLUMNS},
    )
    violations_df = inputs_df.selectExpr(
        "request_id",
        "coalesce(position, 0) AS record_no",
        explode_records(
            {"field_name": quoted(name), "reason": sql}
            for name, sql in reason_exprs.items()
        ),
    )
    return violations_df.filter("reason IS NOT NULL")


def _validate_records(requests: DataFrame, settings: Serving) -> DataFrame:
    """Return one row per accepted record, and one with a null `record_no` per rejected request."""
    input_struct = struct_of(
        {name: as_lenient_number(f"record.{name}") for name in INPUT_COLUMNS}
    )
    inputs_expr = f"transform(records, record -> {input_struct})"
    parsed_df = with_column_no_inline(_parse_records(requests), "inputs", inputs_expr)
    status_expr = f"""CASE
        WHEN inputs IS NULL OR NOT forall(inputs, x -> {_is_valid(settings, "x.")}) THEN {INVALID_BODY}
        WHEN array_size(inputs) NOT BETWEEN 1 AND {settings.max_batch} THEN {BAD_BATCH_SIZE}
        ELSE {ACCEPTED} END"""
    request_columns = [name for name in REQUEST_COLUMNS if name in requests.columns]
    records_df = with_column_no_inline(
        parsed_df, "status_code", status_expr
    ).selectExpr(
        *request_columns,
        "status_code",
        f"posexplode_outer(if(status_code = {ACCEPTED}, inputs, NULL)) AS (record_no, record)",
    )
    return records_df.select(*request_columns, "status_code", "record_no", "record.*")


def accepted_records(requests: DataFrame, settings: Serving) -> DataFrame:
    """Return one row per record of each accepted request, with its inputs as doubles.

    Supports streaming DataFrames.
    """
    return (
        _validate_records(requests, settings)
        .filter(f"status_code = {ACCEPTED}")
        .drop("status_code")
    )


def single_record_requests(requests: DataFrame, settings: Serving) -> DataFrame:
    """Return the inputs of each valid request to the single-record endpoint."""
    parsed_df = _parse_records(requests.filter(f"endpoint = '{SINGLE}'"))
    input_struct = struct_of(
        {name: as_lenient_number(f"records[0].{name}") for name in INPUT_COLUMNS}
    )
    inputs_df = with_column_no_inline(parsed_df, "inputs", input_struct).select(
        "request_id", "inputs.*"
    )
    return valid_inputs(inputs_df, settings)


def score_requests(requests: DataFrame, model: Model, settings: Serving) -> DataFrame:
    """Return the `status_code` and ordered, scored `records` of each request from `distinct_calls`.

    Only accepted requests have records, so each collected list is bounded by `max_batch`.
    """
    scored_df = score(_validate_records(requests, settings), model)
    record_expr = f"if(record_no IS NULL, NULL, struct(record_no, {comma_join(INPUT_COLUMNS)}, {PREDICTION_COLUMN}))"
    return summarize(
        scored_df,
        [*REQUEST_COLUMNS, "status_code"],
        records=f"sort_array(collect_list({record_expr}))",
    )


def build_responses(scored_df: DataFrame, model: Model) -> DataFrame:
    """Build the client responses from the output of `score_requests`."""
    return scored_df.selectExpr(
        "request_id",
        "status_code",
        "array_size(records) AS n_predictions",
        f"if(status_code = {ACCEPTED}, records.{PREDICTION_COLUMN}, NULL) AS predictions_kw",
        f"if(status_code = {ACCEPTED}, {model.version_no}L, NULL) AS version_no",
    )
