"""Strict JSON parsing using Spark's variant type.

`from_json` accepts trailing text and cannot distinguish "12" from 12, or a syntax error from a
type mismatch. A variant preserves each value's JSON type, which allows exact validation.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gustline.functions.numeric import is_whole
from gustline.functions.sql import with_column_no_inline, extend, comma_join, quoted
from gustline.session import bind_to_session, clone_session

# An RFC 8259 number inside a JSON string.
QUOTED_NUMBER_PATTERN = r'^"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)"\z'

# An ISO 8601 timestamp with no time zone, year 1 or later, and up to six fractional digits.
ISO_TIMESTAMP_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
)


def parse_json_document(df: DataFrame, json_column: str) -> DataFrame:
    """Parse `json_column` into `document`, which is null unless the text is exactly one JSON value.

    Spark stops parsing after the first value. To detect trailing content, the text is wrapped in
    an array with its own hash appended as a sentinel. The sentinel is the second element only if
    nothing else follows the value. For duplicate keys, the last value is kept.
    """
    session = clone_session(
        df.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    )
    sentinel = f"xxhash64({json_column})"
    parse_expr = f"try_parse_json('[' || {json_column} || ',' || {sentinel} || ']')"
    is_single_value = f"try_variant_get(document, '$[1]', 'bigint') = {sentinel}"
    parsed_df = with_column_no_inline(
        bind_to_session(df, session), "document", parse_expr
    )
    parsed_df = bind_to_session(parsed_df, df.sparkSession, settle_functions=True)
    return extend(parsed_df, document=f"if({is_single_value}, document, NULL)")


def _object_type(keys: Sequence[str]) -> str:
    return f"struct<{comma_join(f'`{key}`: variant' for key in keys)}>"


def document_as_struct(keys: Sequence[str]) -> str:
    """Extract the document as a struct of variants, or null if it is not an object.

    Keys are case-sensitive.
    """
    return f"try_variant_get(document, '$[0]', '{_object_type(keys)}')"


def document_as_struct_array(keys: Sequence[str]) -> str:
    """Extract the document as an array of structs, or null if it is not an array.

    Each element is converted as in `document_as_struct` and may be null.
    """
    return f"try_variant_get(document, '$[0]', 'array<{_object_type(keys)}>')"


def is_missing(value: str) -> str:
    return f"({value} IS NULL OR is_variant_null({value}))"


def as_number(value: str) -> str:
    """Cast a JSON number to double; other values become null.

    `to_json` quotes a number only if it overflows, so that case needs a fallback.
    """
    overflow = (
        f"if(schema_of_variant({value}) = 'DOUBLE', try_cast({value} AS double), NULL)"
    )
    return f"coalesce(try_cast(to_json({value}) AS double), {overflow})"


def as_integer(value: str) -> str:
    """Cast an integral JSON number, such as 64 or 64.0, to bigint; other values become null."""
    return f"if({is_whole(as_number(value))}, try_cast({value} AS bigint), NULL)"


def as_lenient_number(value: str) -> str:
    """Cast a JSON number or numeric string to double; other values become null."""
    unquoted = f"regexp_extract(to_json({value}), {quoted(QUOTED_NUMBER_PATTERN)})"
    return f"coalesce(try_cast(to_json({value}) AS double), try_cast({unquoted} AS double))"


def as_string(value: str) -> str:
    """Extract a JSON string with its escapes decoded; other values become null."""
    return (
        f"if(schema_of_variant({value}) = 'STRING', try_cast({value} AS string), NULL)"
    )


def as_timestamp(value: str) -> str:
    """Parse a JSON string holding a valid ISO 8601 timestamp; other values become null."""
    text = f"regexp_extract(try_cast({value} AS string), {quoted(ISO_TIMESTAMP_PATTERN)}, 0)"
    return f"try_cast({text} AS timestamp_ntz)"
