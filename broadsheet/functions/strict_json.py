"""Strict JSON parsing: the entire input must be valid.

`from_json` is lenient by default: it accepts single quotes and ignores anything after the first value. Here the
input is parsed as the first element of a two-element array. The second is a sentinel that the input can't forge,
since it contains the input's own hash, and the parser reaches it only if the input is exactly one complete value.

The parser would also reformat fractional numbers, such as `12.50` to `12.5`. In the few inputs that contain any,
they are parsed as strings prefixed with the sentinel and restored to their original form afterwards.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from broadsheet.functions.common import let
from broadsheet.schemas import Schema, to_ddl

# Raise maxStringLen because the parser rejects strings over 20 million characters by default.
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}
_REFORMATTED_NUMBER = (
    r"(?:-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?+(?:[eE][-+]?\d++)?+|-0)(?=\s*+[,\]}])"
)
_VALUE_START = r"[:,\[]\s*+"
# Matches from the end of the previous match up to the next such number, skipping string literals.
_UP_TO_NUMBER = rf"""\G((?:"(?:[^"\\]++|\\.)*+"|(?!{_VALUE_START}{_REFORMATTED_NUMBER})[^"])*+{_VALUE_START})"""


def parse_json_object(text: Column, schema: Schema) -> Column:
    """Parse text into a struct with the given schema, or null unless the entire text is one JSON object."""

    def unwrap(parsed: Column, restore: Callable[[Column], Column]) -> Column:
        is_valid = (F.size(parsed) == 2) & (
            F.get(parsed, 1)["_seal"] == _sentinel(text)
        )
        return F.when(is_valid, restore(parsed[0]))

    return _parse_with_sentinel(text, schema, 0, unwrap)


def parse_json_array(text: Column, schema: Schema) -> Column:
    """Parse text into an array of structs with the given schema, or null unless it is one JSON array of objects."""

    def unwrap(parsed: Column, restore: Callable[[Column], Column]) -> Column:
        is_valid = (F.size(parsed) == 2) & (
            F.get(F.get(parsed, 1), 0)["_seal"] == _sentinel(text)
        )
        return F.when(
            is_valid & F.forall(F.get(parsed, 0), Column.isNotNull),
            F.transform(parsed[0], restore),
        )

    return _parse_with_sentinel(text, schema, 1, unwrap)


def _parse_with_sentinel(
    text: Column, schema: Schema, depth: int, unwrap: Callable[..., Column]
) -> Column:
    """Append the sentinel to text whose records are nested `depth` arrays deep, parse it and `unwrap` the result."""
    sentinel = _sentinel(text)
    suffix = F.concat(
        F.lit("," + "[" * depth + '{"_seal":"'),
        sentinel,
        F.lit('"}' + "]" * (depth + 1)),
    )
    parsed_type = (
        "array<" * (depth + 1)
        + f"struct<{to_ddl(schema)}, _seal string>"
        + ">" * (depth + 1)
    )
    quoted = F.regexp_replace(
        text,
        f"{_UP_TO_NUMBER}({_REFORMATTED_NUMBER})",
        F.format_string('$1"#%s#$2"', sentinel),
    )
    quoted_number_pattern = F.format_string('^#%1$s#|"#%1$s#([^"]*)"', sentinel)

    def parse(has_number: Column) -> Column:
        def restore_numbers(record: Column) -> Column:
            restored = [
                F.regexp_replace(record[name], quoted_number_pattern, "$1").alias(name)
                for name in schema
            ]
            return F.when(has_number, F.struct(*restored)).otherwise(
                _drop_sentinel(record)
            )

        wrapped = F.concat(
            F.lit("["), F.when(has_number, quoted).otherwise(text), suffix
        )
        restore = restore_numbers if preserve_number_format else _drop_sentinel
        return let(
            F.from_json(wrapped, parsed_type, _STRICT_JSON_OPTIONS),
            lambda parsed: unwrap(parsed, restore),
        )

    preserve_number_format = set(schema.values()) == {"string"}
    return let(
        text.rlike(_VALUE_START + _REFORMATTED_NUMBER) & F.lit(preserve_number_format),
        parse,
    )


def _sentinel(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def _drop_sentinel(record: Column) -> Column:
    return record.dropFields("_seal")
