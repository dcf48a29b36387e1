"""Parse Python literals and non-strict JSON into typed columns.

``from_json`` alone is not enough: it does not support ``None`` or some Python escapes, coerces mistyped values
to strings, rewrites ``4.50`` as ``4.5``, and ignores trailing content after the closing brace. A regex therefore
identifies the inputs unaffected by these issues (nearly all of them), which take a fast path in the JVM.
The rest fall back to the standard library, in Arrow batches.
"""

from __future__ import annotations

import ast
from collections.abc import Callable
from typing import Any, NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructType,
)

from playlens.functions.decoding import decode_in_python, load_json_object


class _Dialect(NamedTuple):
    """A literal syntax's fast-path regexes, the token replacements that convert it to JSON, and its fallback decoder."""

    key: str
    missing: str
    string: str
    scalars: dict[type, str]
    as_json: dict[str, str]
    load: Callable[[str], Any]


# A fast-path string contains only escapes with a JSON equivalent, and no tokens that ``as_json`` would corrupt.
_QUOTE = "'(?!: [NTF])"
_PYTHON_ESCAPE = (
    rf"""\\(?:[nrt"]|{_QUOTE}|\\(?!x)|x[0-9a-f]{{2}}|u(?!d)[0-9a-f]{{4}})"""
)
_SINGLE_QUOTED = rf"{_QUOTE}(?:[^'\\\x00-\x1f]++|{_PYTHON_ESCAPE})*+'"
_DOUBLE_QUOTED = rf'"(?:[^"\'\\\x00-\x1f]++|{_QUOTE}|{_PYTHON_ESCAPE})*+"'
_PYTHON_STRING = f"{_SINGLE_QUOTED}|{_DOUBLE_QUOTED}"
_JSON_STRING = r'"(?!: N|NaN")(?:[^"\\\x00-\x1f]++|\\(?:[nrt/\\]|"(?!: N)|u(?!d|00[0-7])[0-9a-f]{4}))*+"'

# Integers that fit in 64 bits, and decimal amounts that round-trip through from_json unchanged.
_INTEGER = "0|-?[1-9][0-9]{0,17}"
_AMOUNT = r"(?:0|[1-9][0-9]{0,4})\.(?:[0-9]?[1-9]|0)"

_PYTHON = _Dialect(
    key="'{}': ",
    missing="None",
    string=_PYTHON_STRING,
    scalars={StringType: _PYTHON_STRING, LongType: _INTEGER, BooleanType: "True|False"},
    as_json={
        "': None": "': null",
        "': True": "': true",
        "': False": "': false",
        r"\x": r"\u00",
    },
    load=ast.literal_eval,
)
_JSON = _Dialect(
    key='"{}": ?',
    missing="null|(?<= )NaN",
    string=_JSON_STRING,
    scalars={
        StringType: f"{_JSON_STRING}|{_AMOUNT}|{_INTEGER}",
        BooleanType: "true|false",
    },
    as_json={'": NaN': '": null'},
    load=load_json_object,
)


def from_python_literal(text: Column, data_type: DataType | str) -> Column:
    """Parse a Python literal as ``data_type`` without executing it.

    Malformed text returns null, as does any field that is missing or has the wrong type. An entire list is null
    if any element has the wrong type; only a list of strings may contain ``None``.
    """
    return _decode(text, data_type, _PYTHON)


def from_json_object(text: Column, data_type: DataType | str) -> Column:
    """Parse a JSON object of strings, booleans and arrays. ``NaN`` becomes null; numbers keep their original text."""
    return _decode(text, data_type, _JSON)


def to_list_literal(values: Column) -> Column:
    """A list of strings as a one-line Python literal, such as ``['A', "it's", None]``."""

    def to_literal(value: Column) -> Column:
        escaped = value
        for character, escape in (
            ("\\", r"\\"),
            ("\n", r"\n"),
            ("\r", r"\r"),
            ("\t", r"\t"),
            ("\0", r"\x00"),
        ):
            escaped = F.replace(escaped, F.lit(character), F.lit(escape))
        return (
            F.when(value.isNull(), "None")
            .when(
                value.contains("'") & ~value.contains('"'),
                F.concat(F.lit('"'), escaped, F.lit('"')),
            )
            .otherwise(
                F.concat(
                    F.lit("'"), F.replace(escaped, F.lit("'"), F.lit(r"\'")), F.lit("'")
                )
            )
        )

    return F.concat(
        F.lit("["), F.array_join(F.transform(values, to_literal), ", "), F.lit("]")
    )


def _decode(text: Column, data_type: DataType | str, dialect: _Dialect) -> Column:
    data_type = DataType.fromDDL(data_type) if isinstance(data_type, str) else data_type
    fallback_text = F.when(
        ~text.rlike(rf"\A(?:{_build_fast_path_pattern(data_type, dialect)})\r?\z"), text
    )
    for token, json_token in dialect.as_json.items():
        text = F.replace(text, F.lit(token), F.lit(json_token))
    fast_path_result = F.struct(
        F.from_json(text, data_type, {"maxStringLen": str(2**31 - 1)}).alias("value")
    )
    return F.coalesce(
        decode_in_python(fallback_text, data_type, dialect.load), fast_path_result
    )["value"]


def _build_fast_path_pattern(data_type: DataType, dialect: _Dialect) -> str:
    """Build a regex for fast-path values of exactly this type. Possessive quantifiers make any input length safe."""
    if isinstance(data_type, StructType):
        values = {
            field.name: _build_fast_path_pattern(field.dataType, dialect)
            for field in data_type
        }
        unknown_field_pattern = rf"(?!(?:{'|'.join(values)})\b)\w++"
        values[unknown_field_pattern] = "|".join(dialect.scalars.values())
        members = [
            f"{dialect.key.format(name)}(?:{dialect.missing}|{value})"
            for name, value in values.items()
        ]
        return _build_sequence_pattern(r"\{", "|".join(members), r"\}")
    if isinstance(data_type, ArrayType):
        is_struct_array = isinstance(data_type.elementType, StructType)
        return _build_sequence_pattern(
            r"\[",
            (
                _build_fast_path_pattern(data_type.elementType, dialect)
                if is_struct_array
                else dialect.string
            ),
            r"\]",
        )
    return dialect.scalars[type(data_type)]


def _build_sequence_pattern(opening: str, element: str, closing: str) -> str:
    return f"{opening}(?:(?:{element})(?:, ?+(?!{closing})|(?={closing})))*+{closing}"
