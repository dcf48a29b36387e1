"""Decode text with the standard library and conform the result to a declared schema."""

from __future__ import annotations

import json
import warnings
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructType,
)

_DECODE_ERRORS = (
    SyntaxError,
    ValueError,
    TypeError,
    OverflowError,
    MemoryError,
    RecursionError,
)
_PYTHON_TYPES = {
    StructType: dict,
    ArrayType: list,
    StringType: str,
    LongType: int,
    BooleanType: bool,
}


def decode_in_python(
    text: Column, data_type: DataType, decoder: Callable[[str], Any]
) -> Column:
    """Apply ``decoder`` in an Arrow UDF, returning a struct with a ``value`` field. Only null text gives a null struct."""
    result_schema = StructType().add("value", data_type)
    arrow_type = to_arrow_type(result_schema)

    def decode_value(source: str | None) -> dict | None:
        try:
            return (
                None
                if source is None
                else {"value": _conform_to_type(decoder(source), data_type)}
            )
        except _DECODE_ERRORS:
            return {"value": None}

    @F.arrow_udf(result_schema)
    def decode(texts: pa.Array) -> pa.Array:
        with warnings.catch_warnings():
            # An unknown escape such as \d is legal, but would log a warning per line on the executor.
            warnings.simplefilter("ignore")
            return pa.array(
                [decode_value(source) for source in texts.to_pylist()], arrow_type
            )

    # Mark as nondeterministic so the optimizer does not inline the UDF into every filter and decode the text again.
    return decode.asNondeterministic()(F.make_valid_utf8(text))


def load_json_object(source: str) -> dict | None:
    """Parse a JSON object, keeping numbers as their original text and treating bare or quoted ``NaN`` as missing."""
    record = json.loads(
        source,
        parse_int=_RawNumber,
        parse_float=_RawNumber,
        parse_constant=_parse_nan_constant,
    )
    if type(record) is not dict:
        return None
    return {
        name: str(value) if type(value) is _RawNumber else value
        for name, value in record.items()
        if value != "NaN"
    }


class _RawNumber(str):
    """The original text of a JSON number."""


def _parse_nan_constant(constant: str) -> None:
    if constant != "NaN":
        raise ValueError(f"{constant} is not JSON")


def _conform_to_type(value: Any, data_type: DataType) -> Any:
    """Recursively conform a decoded value to ``data_type``, replacing type mismatches with ``None``."""
    if type(value) is not _PYTHON_TYPES[type(data_type)]:
        return None
    if isinstance(data_type, StructType):
        return {
            field.name: _conform_to_type(value.get(field.name), field.dataType)
            for field in data_type
        }
    if isinstance(data_type, ArrayType):
        allowed_types = (
            {dict}
            if isinstance(data_type.elementType, StructType)
            else {str, type(None)}
        )
        is_valid = allowed_types.issuperset(map(type, value))
        return (
            [_conform_to_type(element, data_type.elementType) for element in value]
            if is_valid
            else None
        )
    if isinstance(data_type, StringType):
        # Escapes can produce UTF-16 surrogates, which UTF-8 cannot encode: combine pairs and replace lone ones.
        return value.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")
    return value if -(2**63) <= value < 2**63 else None
