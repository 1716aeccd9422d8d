"""JSON parsing with strict syntax and type checks that never raises on bad input.

Schemas are declared in Spark DDL, where ``VARIANT`` accepts a value of any type and returns it as a string.
"""

import re
from functools import cache

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from rungwise.functions.syntax import quoted, struct_of

_NUMERIC_LEAF = re.compile(r"\b(BIGINT|INT|DOUBLE)\b")
_FROM_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'misfit')"

_STRING_REST = r'(?:[^"\\]++|\\.)*+"'
_UP_TO_STRING_VALUE = quoted(rf'\G((?:[^"]++|"{_STRING_REST}\s*+:)*+")({_STRING_REST})')
_NON_STRING_JSON_PATTERN = quoted(
    r"\A(?:[\[{]|(?:true|false|-?\d++(?:\.\d++)?(?:[eE][-+]?\d++)?)\z)"
)


def replace_numeric_types(replacement: str, declared: str) -> str:
    """Replace every numeric type in the DDL type ``declared`` with ``replacement``."""
    return _NUMERIC_LEAF.sub(replacement, declared)


def _checksum(text: str) -> str:
    return f"string(xxhash64({text}))"


def _parse_wrapped_json(text: str, declared: str, field_name: str) -> str:
    """Parse ``text`` into a struct of the map ``field_name`` and the corrupt-record field ``misfit``.

    The parsed JSON is the map's first value. Spark's parser stops after one value and ignores trailing content, so the
    text is wrapped between two sentinel keys set to its own hash. The text cannot contain that hash, so the sentinels
    are the map's only keys if and only if the text is one complete value.
    """
    wrapped = f"""concat('{{"{field_name}":{{"', {_checksum(text)}, '":', {text}, ',"', {_checksum(text)}, '":null}}}}')"""
    return f"from_json({wrapped}, 'STRUCT<{field_name}: MAP<STRING, {declared}>, misfit: STRING>', {_FROM_JSON_OPTIONS})"


def _has_valid_checksum(wrapper_map: str, text: str) -> str:
    return f"map_keys({wrapper_map}) <=> array_repeat({_checksum(text)}, 2)"


def is_broken(text: str) -> str:
    """Check whether ``text`` is non-null and not a complete JSON value, without deserializing the value."""
    return f"({text} IS NOT NULL AND NOT {_has_valid_checksum(_parse_wrapped_json(text, 'STRING', 'skimmed') + '.skimmed', text)})"


def mark_string_values(text: str) -> str:
    """Prefix every string value in valid JSON with an escaped double quote.

    When a value at any depth is then read as STRING, its first character identifies its JSON type.
    """
    return rf"""regexp_replace(ltrim(' \t\r\n', {text}), {_UP_TO_STRING_VALUE}, r'$1\\"$2')"""


def _convert_marked_value(marked: str, data_type: DataType, depth: int = 0) -> str:
    """Recursively convert a JSON value with marked strings to ``data_type``. Type mismatches become null."""
    lambda_var = f"part_{depth}"
    match data_type:
        case ArrayType():
            inner = _convert_marked_value(lambda_var, data_type.elementType, depth + 1)
            prefix = "["
            value = f"transform(from_json({marked}, 'ARRAY<STRING>'), {lambda_var} -> {inner})"
        case MapType():
            inner = f"(key_{depth}, {lambda_var}) -> {_convert_marked_value(lambda_var, data_type.valueType, depth + 1)}"
            prefix = "{"
            value = (
                f"transform_values(from_json({marked}, 'MAP<STRING, STRING>'), {inner})"
            )
        case StructType():
            string_schema = ", ".join(f"{name} STRING" for name in data_type.names)
            inner = struct_of(
                f"{_convert_marked_value(f'{lambda_var}.{f.name}', f.dataType, depth + 1)} AS {f.name}"
                for f in data_type
            )
            prefix = "{"
            value = f"transform(array(from_json({marked}, '{string_schema}')), {lambda_var} -> {inner})[0]"
        case StringType():
            prefix, value = '"', f"substr({marked}, 2)"
        case BooleanType():
            return f"CASE {marked} WHEN 'true' THEN true WHEN 'false' THEN false END"
        case VariantType():
            return f"""substr({marked}, if(startswith({marked}, '"'), 2, 1))"""
        case _:
            return f"try_cast({_convert_marked_value(marked, VariantType())} AS {data_type.simpleString()})"
    return f"if(startswith({marked}, '{prefix}'), {value}, NULL)"


def _may_contain_coerced_strings(
    value: str, data_type: DataType, depth: int = 0
) -> str:
    """Build a predicate for whether any STRING in ``value`` may have been coerced from another JSON type.

    Returns an empty string if ``data_type`` contains no STRING.
    """
    match data_type:
        case ArrayType():
            predicate = _may_contain_coerced_strings(
                f"item_{depth}", data_type.elementType, depth + 1
            )
            return predicate and f"exists({value}, item_{depth} -> {predicate})"
        case MapType():
            return _may_contain_coerced_strings(
                f"map_values({value})", ArrayType(data_type.valueType), depth
            )
        case StructType():
            predicates = (
                _may_contain_coerced_strings(
                    f"{value}.{field.name}", field.dataType, depth
                )
                for field in data_type
            )
            return " OR ".join(filter(None, predicates))
    return (
        f"{value} RLIKE {_NON_STRING_JSON_PATTERN}" if data_type == StringType() else ""
    )


@cache
def typed_value(text: str, declared: str) -> str:
    """Parse ``text`` as the DDL type ``declared``, with null for each value whose type does not match.

    Numbers may be quoted, and integers must have no fraction or exponent. For duplicate fields, the last value is used.

    Spark's typed parser is fast, but it drops quoted numbers, nulls a whole array for one malformed element and
    coerces any value to a string. It is used as the fast path, with a strict fallback for input it may have misparsed.
    """
    data_type = DataType.fromDDL(declared)
    maybe_coerced = (
        _may_contain_coerced_strings("attempt.body", MapType(StringType(), data_type))
        or "false"
    )
    strict_fallback = f"transform(array({mark_string_values(text)}), marked -> {_convert_marked_value('marked', data_type)})[0]"
    value = f"""CASE
        WHEN attempt.misfit IS NULL AND {_has_valid_checksum("attempt.body", text)} AND ({maybe_coerced}) IS NOT TRUE
        THEN map_values(attempt.body)[0]
        WHEN NOT {is_broken(text)} THEN {strict_fallback}
    END"""
    return f"transform(array({_parse_wrapped_json(text, declared.replace('VARIANT', 'STRING'), 'body')}), attempt -> {value})[0]"
