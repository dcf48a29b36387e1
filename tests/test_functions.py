"""Example-based tests for column expressions, and property-based tests against Python's string methods."""

from datetime import date

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playlens.functions import arrays, dates, numbers, sentiment, text, urls
from tests import by_hand
from tests.support import evaluate

NOVEMBER_5 = date(2011, 11, 5)
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x10000))))

EXAMPLES = {
    text.clean_review_text: {
        "It's great! :)": "It's great :)",
        "été, Привет": "été Привет",
        "! \n": "1",
        None: "1",
    },
    text.title_case: {
        "garden's RPG-2x": "Garden'S Rpg-2X",
        " éCOLE  ж": " École  Ж",
        "": "",
        None: None,
    },
    text.tokens: {
        "It's A_b, 3½ İ": ["it's", "a_b", "3½", "i\u0307"],
        "...": [],
        None: [],
    },
    text.index_terms: {"Co-op 2D a Q&A": ["co", "op", "2d"]},
    text.lookup_key: {"\u3000RPG\t": "rpg"},
    numbers.parse_id: {"007": 7, str(2**63 - 1): 2**63 - 1, "0" * 30 + "1": 1}
    | dict.fromkeys([str(2**63), "-1", "+1", " 1", "1\n", "1.0", "١", "", None]),
    numbers.catalog_price: {"4.99": 4.99, " -1e1\xa0": -10.0, ".5": 0.5, "5.": 5.0}
    | {
        "Starting at $9.99": 9.99,
        "Starting at $9.5": 9.0,
        "Starting at $1,249.00": 1.0,
        "Starting 1.234": 1.23,
    }
    | dict.fromkeys(
        [
            "Starting",
            "Starting soon",
            "starting at $9",
            "Free",
            "$5.99",
            "7,99",
            "inf",
            "5d",
            None,
        ],
        0.0,
    ),
    numbers.page_price: {"ARS$ 1.299,00": 12.99, "\n ARS$\xa0649,50 Buy": 6.495}
    | dict.fromkeys(["Free To Play", "Free", " ", None]),
    dates.parse_posted: {
        "Posted March 4, 2013.": date(2013, 3, 4),
        "Posted February 29.": date(2016, 2, 29),
    }
    | dict.fromkeys(
        [
            "Posted February 29, 2013.",
            "Posted Mar 4.",
            "Posted march 4.",
            "Posted May 4",
            "junk",
            None,
        ]
    ),
    dates.parse_release_date: dict.fromkeys(
        ["2011-11-05", "2011-11-05 13:00:00", "November 5, 2011"], NOVEMBER_5
    )
    | dict.fromkeys(
        ["nov 05, 2011", "5 Nov, 2011", "5 Nov 2011", "\t5 NOVEMBER 2011 "], NOVEMBER_5
    )
    | {
        "May 2011": date(2011, 5, 1),
        "November 2011": date(2011, 11, 1),
        "2011": date(2011, 1, 1),
    }
    | dict.fromkeys(
        [
            "Soon..",
            "12/11/2014",
            "2011-02-30",
            "2011-1-5",
            "5 November, 2011",
            "-2011",
            "0000",
            None,
        ]
    ),
    urls.id_from_url: {
        "https://store.example/app/10/Vale_2/": "10",
        "https://store.example/": None,
    },
    urls.title_from_url: {
        "/app/10/Iron__Vale/": "Iron Vale",
        "/a___b/": "a  b",
        "/app/10/": "10",
    }
    | {"a//": "", "a": None},
}

# Up to the end of the Cyrillic block, Java and Python classify the same characters as letters.
texts = st.lists(
    st.text(st.characters(max_codepoint=0x4FF) | st.sampled_from(WHITE_SPACE + "😀")),
    min_size=40,
)


@pytest.mark.parametrize("function", EXAMPLES, ids=lambda function: function.__name__)
def test_function_returns_expected_values(spark, function):
    assert (
        dict(zip(EXAMPLES[function], evaluate(spark, function, EXAMPLES[function])))
        == EXAMPLES[function]
    )


@settings(max_examples=10, deadline=None)
@given(texts)
def test_strip_and_clean_review_text_match_python(spark, values):
    results = evaluate(
        spark,
        lambda value: F.array(text.strip(value), text.clean_review_text(value)),
        values,
    )
    assert results == [[value.strip(), by_hand.clean_text(value)] for value in values]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text("aZéÉßжЖ'-2 \t™"), min_size=40))
def test_title_case_matches_python(spark, values):
    assert evaluate(spark, text.title_case, values) == [
        value.title() for value in values
    ]


def test_title_case_uses_unicode_titlecase_mappings(spark):
    titles = {"garden's RPG-2x": "Garden'S Rpg-2X", "ßeta": "Sseta", "ǆungla": "ǅungla"}
    assert evaluate(spark, text.title_case, titles) == list(titles.values())


def test_blank_to_null_converts_only_short_blank_strings(spark):
    results = evaluate(
        spark, lambda value: text.blank_to_null(value, 2), ["", " ", "  ", "   ", "\t"]
    )
    assert results == [None, None, None, "   ", "\t"]


def test_hash_columns_distinguishes_null_empty_and_swapped_values(spark):
    pairs = [
        [None, "a"],
        ["a", None],
        ["", "a"],
        ["a", ""],
        ["null", "a"],
        [None, None],
    ]
    digests = evaluate(
        spark,
        lambda pair: F.hex(text.hash_columns(pair[0], pair[1])),
        pairs,
        "array<string>",
    )
    assert len(set(digests)) == len(pairs)


def test_parse_release_date_accepts_additional_formats(spark):
    results = evaluate(
        spark,
        lambda value: dates.parse_release_date(value, ["dd/MM/yyyy"]),
        ["05/11/2011", "2011"],
    )
    assert results == [NOVEMBER_5, date(2011, 1, 1)]


def test_merge_labels_returns_null_only_if_both_arrays_are_null(spark):
    pairs = [
        [["B", "A", None], ["A", "a", " "]],
        [None, ["C"]],
        [[], None],
        [None, None],
    ]
    merged = evaluate(
        spark,
        lambda pair: arrays.merge_labels(pair[0], pair[1]),
        pairs,
        "array<array<string>>",
    )
    assert merged == [[" ", "A", "B", "a"], ["C"], [], None]


@pytest.mark.parametrize("values", [[1, 2, 3, 10, 50], [0.1, 0.1, 0.1], [1, 2]])
def test_skewness_matches_pandas(spark, values):
    df = spark.createDataFrame([(float(value),) for value in values], "value double")
    skew = df.agg(numbers.sample_skewness(F.col("value"))).first()[0]
    assert skew == (
        pytest.approx(pd.Series(values).skew()) if len(values) >= 3 else None
    )


def test_tied_scores_resolve_to_lower_label(spark):
    scores = [
        [0.4, 0.4, 0.2],
        [0.4, 0.2, 0.4 + 1e-12],
        [0.2, 0.4, 0.4],
        [0.3, 0.2, 0.5],
        [None, 0.6, None],
    ]
    labels = evaluate(
        spark,
        lambda s: sentiment.label_from_scores(s[0], s[1], s[2]),
        scores,
        "array<double>",
    )
    assert labels == [0, 0, 1, 2, 1]


def test_sentiment_name_is_null_for_unknown_codes(spark):
    assert evaluate(spark, sentiment.sentiment_name, [-1, 0, 2, 3], "int") == [
        None,
        "Negative",
        "Positive",
        None,
    ]
