"""Tests for spelling variant grouping against an all-pairs reference. The words and typos are synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from playlens.llm import jobs, spelling
from playlens.llm.spelling import group_variants, extract_word_occurrences
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_clashing_columns
from tests.support import assert_same_rows, records, collect_sorted_tuples


def is_one_edit_apart(word, other):
    if len(word) == len(other):
        return sum(a != b for a, b in zip(word, other)) == 1
    shorter, longer = sorted((word, other), key=len)
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def reference_spelling_corrections(counts, dominance=5):
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbours = {
        word: min(candidates, key=lambda other: (-counts[other], other))
        for word, candidates in neighbours.items()
        if candidates
    }
    corrections = {
        word: candidate
        for word, candidate in top_neighbours.items()
        if counts[candidate] >= dominance * counts[word]
    }
    for word, n in counts.items():
        root, correction = word, corrections.get(word)
        while root in corrections:
            root = corrections[root]
        yield dict(
            word=word,
            form=correction,
            root=root,
            n=n,
            n_near=len(neighbours[word]),
            form_n=counts.get(correction),
        )


def occurrences(spark, counts):
    counts_df = spark.createDataFrame(
        list(counts.items()), "word string, n int"
    ).coalesce(2)
    return counts_df.select(F.explode(F.array_repeat("word", F.col("n"))).alias("word"))


@pytest.mark.parametrize(
    "tile_words", [2048, 12], ids=["shared_tiles", "crowded_cells_in_blocks"]
)
def test_variants_match_all_pairs_reference(spark, tile_words):
    rng = random.Random(1)
    words = {"".join(rng.choices("aab", k=rng.randint(1, 11))) for _ in range(900)}
    words |= {
        "".join(rng.choices("aé\uffee😀", k=rng.randint(1, 5))) for _ in range(200)
    }
    words |= {f"crowd{chr(0x400 + i)}" for i in range(130)}
    counts = {word: rng.choice([1, 1, 2, 5, 5, 25, 125]) for word in sorted(words)}
    result_df = group_variants(
        occurrences(spark, counts), min_length=1, min_count=1, tile_words=tile_words
    )
    assert_same_rows(result_df, reference_spelling_corrections(counts))


def test_resolves_long_correction_chain_to_root(spark, as_if_large):
    counts = {"b" * i + "a" * (9 - i): 2**i for i in range(10)}
    actual = records(
        group_variants(occurrences(spark, counts), min_count=1, dominance=2)
    )
    assert_same_rows(actual, reference_spelling_corrections(counts, dominance=2))
    assert {row["root"] for row in actual} == {"b" * 9}


def test_filters_short_rare_and_null_words_and_compares_long_words_in_full(spark):
    long_word = "ab" * 20_000
    valid_counts = {
        "colour": 25,
        "colours": 5,
        "coluor": 5,
        long_word: 30,
        long_word[:-1] + "c": 6,
        long_word[1:]: 5,
        f"c{long_word[1:-1]}c": 5,
    }
    input_df = occurrences(
        spark, valid_counts | {"color": 500, "colourr": 4, "": 9, None: 9}
    )
    assert_same_rows(
        group_variants(with_clashing_columns(input_df, "n", "form", "cell")),
        reference_spelling_corrections(valid_counts),
    )


def test_extracts_latin_words_and_lowercases_only_ascii(spark):
    rows = [
        (1, "Ünïcode's ÉCOLE×2 Naïve-ŁÓDŹ"),
        (None, "Twice"),
        (None, "Twice"),
        *enumerate(EDGE_CASE_TEXTS[:3], 2),
    ]
    actual = collect_sorted_tuples(
        extract_word_occurrences(
            with_clashing_columns(documents(spark, rows), "word"), min_length=2
        )
    )
    assert actual == [
        (None, "twice"),
        (None, "twice"),
        (1, "naïve"),
        (1, "École×"),
        (1, "Ód"),
        (1, "Ünïcode"),
    ]


def test_empty_input_returns_no_variants(spark):
    assert group_variants(extract_word_occurrences(documents(spark, []))).isEmpty()


def test_rejects_dominance_that_allows_correction_cycles(spark):
    with pytest.raises(ValueError, match="above 1"):
        group_variants(occurrences(spark, {}), dominance=1)


def test_report_matches_reference_on_sample_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    counts = Counter(
        row["word"] for row in records(spelling.extract_word_occurrences(docs))
    )
    frequent_counts = {
        word: n for word, n in counts.items() if len(word) >= 6 and n >= 5
    }
    assert_same_rows(
        jobs.spelling_variants(spark, small_dir),
        reference_spelling_corrections(frequent_counts),
    )
