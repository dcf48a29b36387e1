"""Tests for parsing Python literals and JSON. The malformed and malicious inputs are synthetic."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playlens.functions.literals import (
    from_json_object,
    from_python_literal,
    to_list_literal,
)
from tests.support import evaluate

RECORD_SCHEMA = (
    "name string, flag boolean, count bigint, parts array<struct<name string>>"
)
NULL_RECORD = dict(name=None, flag=None, count=None, parts=None)

# Strings containing keywords, delimiters and escapes that are special in Python or JSON.
tricky_text = st.lists(
    st.sampled_from(["None", "True", "False", "NaN"])
    | st.sampled_from(
        ["'", '"', "\\", ": ", "x41", "u0041", "\xa0", "\n", "\0", "😀", "}", ", "]
    )
    | st.characters(codec="utf-8"),
    max_size=6,
).map("".join)


def decode(spark, decoder, sources, data_type=RECORD_SCHEMA):
    rows = evaluate(spark, lambda source: decoder(source, data_type), sources)
    return [row and row.asDict(recursive=True) for row in rows]


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.fixed_dictionaries(
            {
                "other": tricky_text | st.floats(allow_nan=False, allow_infinity=False),
                "name": tricky_text | st.none(),
                "flag": st.booleans() | st.none(),
                "count": st.integers(-(2**63), 2**63 - 1),
                "parts": st.lists(
                    st.fixed_dictionaries({"name": tricky_text}), max_size=2
                ),
            }
        ),
        min_size=20,
    )
)
def test_python_repr_round_trips(spark, values):
    assert decode(spark, from_python_literal, map(repr, values)) == [
        {k: value[k] for k in NULL_RECORD} for value in values
    ]


def test_preserves_keywords_and_escapes_inside_strings(spark):
    names = [
        ": True",
        "a': None",
        "\"a': False",
        "\\x41",
        "\\\xa0",
        "\\\\x",
        "\x7f\u200b\U000e0001",
        "True",
    ]
    assert decode(
        spark, from_python_literal, [repr({"name": name}) for name in names]
    ) == [NULL_RECORD | {"name": name} for name in names]


def test_parses_alternative_literal_syntax(spark):
    expected_names = {
        '  {"name":"a",}  # note': "a",
        "{'name': 'a' 'b'}": "ab",
        "{'name': r'\\n'}": "\\n",
        "{'name': '\\101\\d\\N{BULLET}\\/'}": "A\\d•\\/",
        "{'name': 'first', 'name': 'last'}": "last",
        "{'name': '\\ud83d\\ude00 \\ud83d'}": "😀 \ufffd",
    }
    assert decode(spark, from_python_literal, expected_names) == [
        NULL_RECORD | {"name": name} for name in expected_names.values()
    ]


def test_type_mismatches_return_null(spark):
    sources = [
        "{'name': 5, 'flag': 1, 'count': True, 'parts': ({},)}",
        "{'name': b'a', 'flag': 'True', 'count': '5', 'parts': [{}, None]}",
        "{'name': ['a'], 'count': 9223372036854775808, 'parts': {}}",
        "{'count': 5.0}",
    ]
    assert decode(spark, from_python_literal, sources) == [NULL_RECORD] * len(sources)


def test_malformed_input_returns_null_without_executing_code(spark, tmp_path):
    marker = tmp_path / "was-run"
    sources = [
        None,
        "",
        "{'name': 'cut",
        "{'flag': true}",
        "{} x",
        "[]",
        "{[]: 1}",
        "\0",
        "[" * 5000,
        "{'count': 01}",
    ]
    sources.append(f"open({str(marker)!r}, 'w')")
    assert decode(spark, from_python_literal, sources) == [None] * len(sources)
    assert not marker.exists()


def test_long_lists_and_strings_are_not_truncated(spark):
    value = NULL_RECORD | {
        "name": "a\n'\"" * 100_000,
        "parts": [{"name": "p"}] * 50_000,
    }
    assert decode(spark, from_python_literal, [repr(value), repr(value)[:-1]]) == [
        value,
        None,
    ]


def test_parses_strings_over_20_million_characters(spark):
    source = F.concat(
        F.lit("{'name': '"),
        F.repeat(F.col("id").cast("string"), 20_100_000),
        F.lit("'}"),
    )
    decoded = spark.range(1, numPartitions=1).select(
        from_python_literal(source, "name string").alias("record")
    )
    assert decoded.select(F.length("record.name")).first()[0] == 20_100_000


@settings(max_examples=10, deadline=None)
@given(
    st.lists(
        st.fixed_dictionaries(
            {"title": tricky_text, "tags": st.lists(tricky_text, max_size=2)}
        ),
        min_size=20,
    )
)
def test_json_objects_round_trip(spark, values):
    dump_options = [{}, {"ensure_ascii": False}, {"separators": ",:"}, {"indent": 1}]
    sources = [
        json.dumps(value, **options) for options in dump_options for value in values
    ]
    expected = [
        value | {"title": None} if value["title"] == "NaN" else value
        for value in values
    ] * len(dump_options)
    assert (
        decode(spark, from_json_object, sources, "title string, tags array<string>")
        == expected
    )


def test_json_preserves_two_decimal_price_format(spark):
    amounts = spark.range(200_000).select(
        F.expr("format_string('%d.%02d', id div 100, id % 100)").alias("amount")
    )
    record = from_json_object(
        F.format_string('{"price": %s}', "amount"), "price string"
    )
    assert (
        amounts.withColumn("price", record["price"])
        .filter("price IS DISTINCT FROM amount")
        .isEmpty()
    )


def test_json_preserves_number_format_and_maps_nan_to_null(spark):
    prices = {
        "4.50": "4.50",
        "1e3": "1e3",
        '"\\u00e9"': "é",
        "NaN": None,
        '"NaN"': None,
        "true": None,
        "[1]": None,
    }
    decoded = decode(
        spark,
        from_json_object,
        [f'{{"price": {price}}}' for price in prices],
        "price string",
    )
    assert decoded == [{"price": price} for price in prices.values()]


def test_json_string_arrays_accept_only_strings_and_nulls(spark):
    sources = ['{"tags": ["a", null]}', '{"tags": ["a", 1]}', '{"tags": "a"}']
    decoded = decode(spark, from_json_object, sources, "tags array<string>")
    assert [record["tags"] for record in decoded] == [["a", None], None, None]


def test_malformed_or_non_object_json_returns_null(spark):
    sources = [
        '{"price": 1} x',
        '{"price": 1',
        "{'price': 1}",
        '[{"price": 1}]',
        '{"price": Infinity}',
        "null",
        " ",
    ]
    assert decode(spark, from_json_object, sources, "price string") == [None] * len(
        sources
    )


@settings(max_examples=10, deadline=None)
@given(st.lists(st.lists(tricky_text | st.none(), max_size=3) | st.none(), min_size=30))
def test_list_literals_round_trip(spark, lists):
    def round_trip(values):
        return from_python_literal(to_list_literal(values), "array<string>")

    assert evaluate(spark, round_trip, lists, "array<string>") == lists


def test_list_literals_match_python_repr(spark):
    lists = [["A", "it's", None], [], ["'\"", "a\\b\n"]]
    assert evaluate(spark, to_list_literal, lists, "array<string>") == list(
        map(repr, lists)
    )


def test_invalid_string_list_literals_return_null(spark):
    sources = ["None", "Action", "[1]", "('a',)", "['cut"]
    assert (
        evaluate(
            spark,
            lambda source: F.isnull(from_python_literal(source, "array<string>")),
            sources,
        )
        == [True] * 5
    )
