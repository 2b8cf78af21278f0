"""Parse the feed's JSON payloads. Malformed input returns null and never fails a job."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The top-level field that wraps every response, and the feed's timestamp format.
RESPONSE_FIELD = "bustime-response"
READING_TIME_FORMAT = "yyyyMMdd HH:mm"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_READING_TIME_PATTERN = r"\A(?!0000)\d{8} \d\d:\d\d\z"
_DECIMAL_NUMBER_PATTERN = r"\A\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"
_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"
_ACCESS_KEY_PATTERN = r"([?&]key=)[A-Za-z0-9_-]+"


def parse_json(text: Column | str, data_type: str) -> Column:
    """Parse ``text`` using ``from_json`` with Spark's non-standard JSON extensions disabled."""
    return F.from_json(text, data_type, _STRICT_JSON_OPTIONS)


def single_json_or_null(body: Column | str) -> Column:
    """Return ``body`` if only whitespace follows its first JSON value, otherwise null.

    Spark's parsers ignore trailing content. To detect it, the body is wrapped in an array followed by
    a sentinel, which must parse as the second element. The sentinel is the body's own hash, so the
    body cannot spoof it.
    """
    body = F.col(body) if isinstance(body, str) else body
    sentinel = F.xxhash64(body).cast("string")
    wrapped_body = F.concat(F.lit("["), body, F.lit(',"'), sentinel, F.lit('"]'))
    return F.when(F.get_json_object(wrapped_body, "$[1]") == sentinel, body)


def get_response_field(
    body: Column | str, field_name: str, data_type: str = "string"
) -> Column:
    """Extract a response field from ``body``. Arrays and objects read as strings keep their JSON text."""
    response_schema = f"struct<`{RESPONSE_FIELD}`: struct<`{field_name}`: {data_type}>>"
    return parse_json(single_json_or_null(body), response_schema)[RESPONSE_FIELD][
        field_name
    ]


def is_json_string(variant: Column) -> Column:
    """Return whether a variant holds a JSON string. Never returns null."""
    return F.schema_of_variant(variant).eqNullSafe("STRING")


def entries(body: Column | str, field_name: str, entry_type: str) -> Column:
    """Parse the response field ``field_name`` as an array of ``entry_type``; null if there is no such array.

    A well-formed array is parsed directly. If that returns null, entries are parsed individually, which
    handles a single object and arrays with invalid elements. A string is never treated as an array or
    an entry, even if it contains JSON. A field of the wrong type becomes null without affecting the others.
    """
    field_json = F.when(
        ~is_json_string(get_response_field(body, field_name, "variant")),
        get_response_field(body, field_name),
    )
    raw_entries = parse_json(
        F.regexp_replace(field_json, r"(?s)\A\{.*", "[$0]"), "array<string>"
    )
    variants = F.coalesce(
        get_response_field(body, field_name, "array<variant>"), F.array()
    )

    def parse_entry(raw_entry: Column, variant: Column) -> Column:
        return F.when(~is_json_string(variant), parse_json(raw_entry, entry_type))

    return F.coalesce(
        get_response_field(body, field_name, f"array<{entry_type}>"),
        F.zip_with(raw_entries, variants, parse_entry),
    )


def quote_numbers(body: Column | str, fields: Iterable[str]) -> Column:
    """Quote the numeric values of ``fields`` in ``body`` so parsing preserves their original formatting."""
    return F.regexp_replace(
        body, rf'("(?:{"|".join(fields)})"\s*:\s*)({_JSON_NUMBER_PATTERN})', '$1"$2"'
    )


def to_reading_time(text: Column) -> Column:
    """Parse ``text`` as a UTC timestamp, returning null unless it exactly matches the feed's format."""
    utc_timestamp = F.try_to_timestamp(
        F.concat(text, F.lit("Z")), F.lit(READING_TIME_FORMAT + "X")
    )
    return F.when(text.rlike(_READING_TIME_PATTERN), utc_timestamp)


def to_number(text: Column) -> Column:
    """Parse a decimal number as a double. Anything else is null, even ``NaN`` and ``1d``, which a cast accepts."""
    return F.when(text.rlike(_DECIMAL_NUMBER_PATTERN), text.try_cast("double"))


def to_integer(text: Column) -> Column:
    """Parse a 32-bit integer with no decimal point, returning null for anything else."""
    return text.try_cast("int")


def redact_keys(text: Column) -> Column:
    """Replace the value of every ``key`` URL parameter in ``text`` with ``REDACTED``."""
    return F.when(
        text.contains("key="), F.regexp_replace(text, _ACCESS_KEY_PATTERN, "$1REDACTED")
    ).otherwise(text)
