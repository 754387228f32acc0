"""Strict JSON decoding of message payloads.

``from_json`` ignores trailing content, so it would load only the first of two concatenated values.
To detect this, a payload is parsed as an array element next to a sentinel it cannot contain: its
own hash. The sentinel is at the expected index only if the payload is exactly one complete value.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    decode,
    encode,
    from_json,
    get,
    is_valid_utf8,
    lit,
    regexp_replace,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from claimloom.functions.columns import with_pushdown_barrier
from claimloom.schemas import STRING, build_schema

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

JSON_NUMBER = r"\A-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?\z"
EMPTY_OBJECT = r"\A[ \t\r\n]*\{[ \t\r\n]*\}[ \t\r\n]*\z"

# Matches a line of Spark-serialized JSON that is a number or starts a value that may contain one.
_MAYBE_NUMERIC_PATTERN = r'(?m)^(-?\d+(\.\d+(E-?\d+)?)?$|["\[{])'
# In valid JSON, captures the text before the next unquoted number, and the number itself.
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)([\d-][\d.eE+-]*+)'

# Maps bytes to characters one-to-one, so string functions can split invalid UTF-8 losslessly.
_BYTE_CHARSET = "ISO-8859-1"


def is_utf8(payload: Column) -> Column:
    """Check whether the payload is valid UTF-8."""
    return is_valid_utf8(payload.cast("string"))


def is_json(payload: Column) -> Column:
    """Check whether the payload is exactly one standard JSON value of any type."""
    sentinel = _payload_hash(payload)
    items = from_json(
        _concat_as_string("[", payload, ',"', sentinel, '"]'),
        ArrayType(STRING),
        STRICT_JSON_OPTIONS,
    )
    return is_utf8(payload) & get(items, 1).eqNullSafe(sentinel)


def with_json_object(
    df: DataFrame,
    payload: Column,
    schema: StructType,
    output_col: str,
    numeric_fields: Collection[str] = (),
) -> DataFrame:
    """Parse the payload into ``output_col``; null unless it is exactly one UTF-8 JSON object.

    A type mismatch nulls only the affected field. String fields instead take the JSON text of any
    value, with numeric literals preserved verbatim. String fields in ``numeric_fields`` keep only
    a number's value as a double. Only payloads flagged as corrupt are reparsed for validation.
    """
    sentinel = _payload_hash(payload)
    text = _concat_as_string(
        '{"items":[{"_seal":"',
        sentinel,
        '"},',
        payload,
        ',{"_seal":"',
        sentinel,
        '"}]}',
    )
    envelope_schema = build_schema(
        items=ArrayType(build_schema(schema, _seal=STRING)), flaw=STRING
    )
    parsed = from_json(
        text,
        envelope_schema,
        {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "flaw"},
    )

    first, value, last = (get(col(output_col)["items"], i) for i in range(3))
    sentinels_match = (first["_seal"] == sentinel) & (last["_seal"] == first["_seal"])
    # Type mismatches and malformed strings are both flagged as corrupt; reparse to distinguish them.
    is_well_formed = col(output_col)["flaw"].isNull() | is_json(payload)
    decoded = when(sentinels_match & is_utf8(payload) & is_well_formed, value)
    df = df.withColumn(output_col, with_pushdown_barrier(parsed)).withColumn(
        output_col, with_pushdown_barrier(decoded)
    )
    string_fields = [
        field.name
        for field in schema
        if field.dataType == STRING and field.name not in numeric_fields
    ]
    return (
        _restore_numeric_literals(df, payload, output_col, string_fields)
        if string_fields
        else df
    )


def _restore_numeric_literals(
    df: DataFrame, payload: Column, output_col: str, field_names: Sequence[str]
) -> DataFrame:
    """Restore numeric literals in string fields, which Spark rounds to doubles while parsing.

    The few affected payloads are reparsed with every number quoted and wrapped in sentinels.
    """
    sentinel = _payload_hash(payload)
    value = col(output_col)
    reparsed_col = f"_{output_col}_again"
    number_replacement = _concat_as_string('$1"<', sentinel, ":$2:", sentinel, '>"')
    sentinel_pattern = _concat_as_string('"?<', sentinel, ":|:", sentinel, '>"?')
    quoted = regexp_replace(
        payload.cast("string"), _NEXT_NUMBER_PATTERN, number_replacement
    )
    needs_reparse = concat_ws("\n", *(value[name] for name in field_names)).rlike(
        _MAYBE_NUMERIC_PATTERN
    )
    fields = from_json(
        quoted, build_schema(**dict.fromkeys(field_names, STRING)), STRICT_JSON_OPTIONS
    )
    reparsed = when(
        needs_reparse, struct(fields.alias("fields"), sentinel_pattern.alias("seals"))
    )

    restored = value
    for name in field_names:
        original_text = regexp_replace(
            col(reparsed_col)["fields"][name], col(reparsed_col)["seals"], ""
        )
        restored = restored.withField(name, original_text)
    result = when(col(reparsed_col).isNull(), value).otherwise(restored)
    df = df.withColumn(reparsed_col, with_pushdown_barrier(reparsed))
    return df.withColumn(output_col, with_pushdown_barrier(result)).drop(reparsed_col)


def _payload_hash(payload: Column) -> Column:
    return xxhash64(payload).cast("string")


def _concat_as_string(*parts: Column | str) -> Column:
    return concat(*[lit(part).cast("string") for part in parts])


def is_empty_object(payload: Column) -> Column:
    """Check whether the payload is ``{}``, ignoring whitespace."""
    return payload.cast("string").rlike(EMPTY_OBJECT)


def lenient_number(text: Column) -> Column:
    """Parse a JSON number, returning 0 for null or "" and null for any other invalid input."""
    return when(text.isNull() | (text == ""), 0.0).when(
        text.rlike(JSON_NUMBER), text.try_cast("double")
    )


def payload_lines(payload: Column) -> Column:
    """Split the payload into an array of non-blank lines, as bytes."""
    lines = split(decode(payload, _BYTE_CHARSET), "\n")
    non_blank_lines = F.filter(lines, lambda line: line.rlike(r"[^ \t\r]"))
    return transform(non_blank_lines, lambda line: encode(line, _BYTE_CHARSET))
