"""Test spaced-seed decontamination against a brute-force sliding-window comparison, using a synthetic benchmark."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from playlens.llm import decontamination
from playlens.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    flag_contamination,
    unchecked_items,
)
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    positions_to_spans,
    documents,
    replace_random_words,
    generate_words,
)
from tests.support import assert_same_rows, records, collect_sorted_tuples

BENCHMARK_SCHEMA = "item_id bigint, text string"


def reference_decontamination(rows, items, config):
    def tokenize(text):
        return np.array(
            [hash(word) for word in re.findall(r"[^\W_]+", (text or "").lower())]
        )

    for doc_id, text in rows:
        words, leaked, matched_ids = tokenize(text), set(), []
        for item_id, item in ((item_id, tokenize(text)) for item_id, text in items):
            width = min(len(item), config.window)
            if config.shortest <= width <= len(words):
                distances = (
                    sliding_window_view(words, width)[:, None]
                    != sliding_window_view(item, width)
                ).sum(axis=2)
                max_distance = width * config.substitutions // config.window
                for start in np.flatnonzero(
                    (distances <= max_distance).any(axis=1)
                ).tolist():
                    leaked.update(range(start, start + width))
                    matched_ids.append(item_id)
        min_id = min(
            (item_id for item_id in matched_ids if item_id is not None), default=None
        )
        yield dict(
            doc_id=doc_id,
            contaminated=bool(matched_ids),
            item_id=min_id,
            n_leaked=len(leaked),
            leaks=positions_to_spans(leaked),
        )


@pytest.mark.parametrize(
    "overlap, max_surroundings",
    [
        (OverlapConfig(), 32),
        (OverlapConfig(), 1),
        (OverlapConfig(), 0),
        (OverlapConfig(8, 0, ("11111111",)), 2),
    ],
    ids=["tolerant", "some_seeds_crowded", "all_seeds_crowded", "exact"],
)
def test_flag_contamination_matches_brute_force(
    spark, monkeypatch, overlap, max_surroundings
):
    monkeypatch.setattr(decontamination, "MAX_SURROUNDINGS", max_surroundings)
    rng = random.Random(1)
    shared_prefix = generate_words(rng, 25)
    items = [generate_words(rng, length) for length in (13, 60, 14, 9, 7, 3)] + [
        generate_words(rng, 30, vocabulary=2)
    ]
    items += [shared_prefix + generate_words(rng, 10) for _ in range(3)]
    texts = [
        ["x" if i in pair else word for i, word in enumerate(items[0])]
        for pair in combinations(range(13), 2)
    ]
    for length in range(4, 13):
        items.append(generate_words(rng, length))
        texts += [
            ["x" if i == pos else word for i, word in enumerate(items[-1])]
            for pos in range(length)
        ]
    for item in items:
        variants = [
            item,
            item[1:],
            item[:12],
            *(
                replace_random_words(rng, item, num_edits)
                for num_edits in (1, 2, 3, len(item) // 4)
            ),
        ]
        texts += [
            generate_words(rng, rng.choice([0, 1, 30]))
            + variant
            + generate_words(rng, rng.choice([0, 1, 30]))
            for variant in variants
        ]
    texts += [generate_words(rng, 20, vocabulary=2) for _ in range(20)] + [
        generate_words(rng, 20_000) + items[2]
    ]
    texts = [
        *map(" ".join, texts),
        '"' + ",\n".join(items[1]).upper() + '?"',
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (0, "clean"),
        (None, texts[0]),
        (None, "clean"),
    ]
    benchmark = [
        *enumerate(map(" ".join, items)),
        (1, " ".join(items[1])),
        (50, None),
        (51, ""),
    ]
    benchmark[2] = (None, benchmark[2][1])
    with pytest.warns(UserWarning, match="1 benchmark items have under 4 words"):
        actual = flag_contamination(
            documents(spark, rows),
            spark.createDataFrame(benchmark, BENCHMARK_SCHEMA),
            overlap,
        )
    assert_same_rows(
        actual.drop("text", "source"),
        reference_decontamination(rows, benchmark, overlap),
    )


def test_detects_short_and_unsegmented_items_and_reports_unchecked_items(spark):
    items = [
        "What is the capital of France?",
        "小明有五个苹果，他吃了两个，还剩几个苹果？",
        "How many legs does a spider have in total, roughly?",
        "แมวกินปลาสามตัวทุกวันที่บ้าน",
        "Paris",
        None,
    ]
    texts = [
        "Quiz: what is the capital of France",
        "今天的作业是小明有五个苹果他吃了三个还剩几个苹果请回答",
        "So how many legs does a beetle have in total, roughly",
        "วันนี้แมวกินปลาสามตัวทุกวันที่บ้านนะ",
        "What is the capital of Spain? Not Paris. 小明喜欢苹果。",
    ]
    benchmark_df = spark.createDataFrame(list(enumerate(items)), BENCHMARK_SCHEMA)
    docs_df = corpus.with_clashing_columns(
        documents(spark, enumerate(texts)), "item_id", "leaks", "seed", "mask"
    )
    with pytest.warns(UserWarning, match="unchecked_items"):
        actual = records(flag_contamination(docs_df, benchmark_df))
    assert {row["doc_id"]: row["item_id"] for row in actual} == {
        0: 0,
        1: 1,
        2: 2,
        3: 3,
        4: None,
    }
    corpus.assert_clashing_columns_preserved(actual)
    assert collect_sorted_tuples(unchecked_items(benchmark_df)) == [
        (4, "Paris", 1),
        (5, None, 0),
    ]


def test_shared_prefix_does_not_cause_join_explosion(spark, monkeypatch):
    rng = random.Random(3)
    shared_prefix = "which of the following is the best".split()
    items, texts = (
        [" ".join(shared_prefix + generate_words(rng, 12)) for _ in range(400)]
        for _ in range(2)
    )
    join_row_counts = []
    original_join = decontamination.lookup_join

    def join_spy(*args):
        join_row_counts.append(original_join(*args).count())
        return original_join(*args)

    monkeypatch.setattr(decontamination, "lookup_join", join_spy)
    docs_df = documents(
        spark, enumerate([*texts, " ".join(items[7].split()[:11] + ["other", "words"])])
    )
    actual = flag_contamination(
        docs_df, spark.createDataFrame(list(enumerate(items)), BENCHMARK_SCHEMA)
    )
    assert collect_sorted_tuples(
        actual.filter("contaminated").select("doc_id", "item_id")
    ) == [(400, 7)]
    assert max(join_row_counts) < 400 * 400 / 10


def test_drop_contaminated_preserves_clean_documents(spark, as_if_large):
    question = " ".join(generate_words(random.Random(2), 20))
    docs_df = documents(spark, [(1, f"Quiz: {question}"), (2, "clean"), (3, None)])
    docs_df = corpus.with_clashing_columns(docs_df, "item_id", "leaks")
    actual = records(
        drop_contaminated(
            docs_df, spark.createDataFrame([(7, question)], BENCHMARK_SCHEMA)
        )
    )
    assert_same_rows(actual, records(docs_df.filter("doc_id > 1")))


@pytest.mark.parametrize(
    "rows", [[], [(1, "a b c d e f g h")]], ids=["no_documents", "one_document"]
)
def test_empty_benchmark_flags_no_documents(spark, rows):
    actual = flag_contamination(
        documents(spark, rows), spark.createDataFrame([], BENCHMARK_SCHEMA)
    )
    assert [row["contaminated"] for row in records(actual)] == [False] * len(rows)


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        OverlapConfig(masks=("11111",))
