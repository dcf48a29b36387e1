"""Tests for source mixing targets against an iterative reallocation reference, and for Pareto sampling."""

import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from playlens.llm import jobs
from playlens.llm.mixing import plan_mix, repeat_copies
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, only, split_words
from tests.support import (
    assert_same_rows,
    evaluate,
    read_table,
    records,
    collect_sorted_tuples,
)


def reference_source_targets(sizes, weights, budget, max_copies):
    capped = {}
    while True:
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in capped
        )
        remaining_budget = budget * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining_budget * weights[source] / (uncapped_weight or 1)
            for source in sizes
        } | capped
        newly_capped = {
            source: max_copies * size
            for source, size in sizes.items()
            if targets[source] > max_copies * size
        }
        if not newly_capped:
            return targets
        capped |= newly_capped


def assert_meets_targets(plan_rows, weights, budget, max_copies):
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for row in plan_rows:
        sizes[row["source"]] += row["size"]
        rows_by_source[row["source"]].append(row)
    for source, target in reference_source_targets(
        sizes, weights, budget, max_copies
    ).items():
        rows, rate = rows_by_source[source], target / (sizes[source] or 1)
        assert all(
            (row["source_size"], row["target"])
            == (sizes[source], pytest.approx(target))
            for row in rows
        )
        assert all(
            abs(row["copies"] - rate) < 1 if row["size"] else row["copies"] == 0
            for row in rows
        )
        sampled_size = sum(row["copies"] * row["size"] for row in rows)
        assert abs(sampled_size - target) <= max(row["size"] for row in rows) / 2


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    counts = {
        "hot": 900,
        "B": 60,
        "a": 300,
        "": 40,
        "é": 5,
        "😀": 200,
        "\uffff": 100,
        None: 150,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (doc_id, "w " * rng.randrange(1, 200), source)
        for doc_id, source in enumerate(sources)
    ]
    edge_case_rows = [(-1 - i, text, "a") for i, text in enumerate(EDGE_CASE_TEXTS)]
    return [
        *rows,
        *edge_case_rows,
        *edge_case_rows,
        (None, "no id", "hot"),
        (2**62, None, "wordless"),
        (-99, "long " * 30_000, "single"),
    ]


def test_cyclic_weights_meet_targets_deterministically(spark, rows):
    docs = corpus.with_clashing_columns(documents(spark, rows), "size", "target")
    plan_rows = records(plan_mix(docs, (5, 2, 1), budget=1.5))
    assert len(plan_rows) == len(rows)
    assert all(row["size"] == len(split_words(row["text"])) for row in plan_rows)
    corpus.assert_clashing_columns_preserved(plan_rows)
    sorted_sources = sorted(
        {source for _, _, source in rows}, key=lambda source: (source is None, source)
    )
    assert_meets_targets(plan_rows, dict(zip(sorted_sources, cycle((5, 2, 1)))), 1.5, 2)

    rerun_df = plan_mix(
        documents(spark, rows[::-1]).repartition(5), (5, 2, 1), budget=1.5
    )
    assert_same_rows(
        rerun_df.select("doc_id", "copies"), only(plan_rows, "doc_id", "copies")
    )


def test_plan_without_text_matches_full_plan_and_avoids_input_rescan(
    spark, rows, tmp_path
):
    corpus.with_clashing_columns(documents(spark, rows), "size", "draw").write.parquet(
        str(tmp_path / "texts")
    )
    docs = spark.read.parquet(str(tmp_path / "texts"))
    plan_without_text = plan_mix(docs, (5, 2, 1), budget=1.5, with_text=False)
    assert not set(plan_without_text.inputFiles()) & set(docs.inputFiles())
    assert_same_rows(
        plan_without_text, records(plan_mix(docs, (5, 2, 1), budget=1.5).drop("text"))
    )


def test_named_weights_exclude_unlisted_sources(spark, rows, as_if_large):
    weights = {"hot": 1.0, "B": 3.0, None: 0.5, "absent": 9.0}
    plan_rows = records(
        plan_mix(documents(spark, rows), weights, budget=0.4, max_copies=3)
    )
    assert_meets_targets(
        plan_rows, {source: weights.get(source, 0) for _, _, source in rows}, 0.4, 3
    )


def test_fixed_count_sampling_probability_is_proportional_to_size(spark):
    sizes = [1] * 2000 + [3] * 2000 + [100] * 5
    # Inclusion probabilities of 0.1, 0.3 and 1 give an expected 2,500 words in 805 documents.
    docs = documents(
        spark, [(doc_id, "w " * size, "only") for doc_id, size in enumerate(sizes)]
    )
    plan_df = plan_mix(docs, [1], budget=2500 / sum(sizes), fixed="documents")
    copies_by_size = dict(collect_sorted_tuples(plan_df.groupBy("size").sum("copies")))
    assert sum(copies_by_size.values()) == 805
    assert copies_by_size == {
        1: pytest.approx(200, abs=40),
        3: pytest.approx(600, abs=40),
        100: 5,
    }


def pareto_sample(sizes, uniforms, target_words):
    """Return the prefix of Pareto-ranked document IDs whose total word count is closest to the target."""
    low, high = 0.0, 1.0
    for _ in range(100):
        mid = (low + high) / 2
        is_below_target = (
            sum(min(1, mid * size) * size for size in sizes.values()) < target_words
        )
        low, high = (mid, high) if is_below_target else (low, mid)

    def rank(doc_id):
        probability = min(1, high * sizes[doc_id])
        uniform = uniforms[doc_id]
        return uniform * (1 - probability) / ((1 - uniform) * probability)

    ranked_ids = sorted((doc_id for doc_id, size in sizes.items() if size), key=rank)
    prefixes = (ranked_ids[:count] for count in range(len(ranked_ids), -1, -1))
    return min(
        prefixes,
        key=lambda prefix: round(abs(sum(map(sizes.get, prefix)) - target_words), 6),
    )


def test_report_matches_reference_pareto_sample(spark, medium_dir):
    docs = read_table(medium_dir, "documents")
    sizes_by_source = defaultdict(dict)
    for row in docs:
        sizes_by_source[row["source"]][row["doc_id"]] = len(split_words(row["text"]))
    ids = [row["doc_id"] for row in docs]
    hashes = evaluate(spark, lambda doc_id: F.xxhash64(F.lit(0), doc_id), ids, "bigint")
    uniforms = {doc_id: id_hash % 2**64 / 2**64 for doc_id, id_hash in zip(ids, hashes)}
    totals = {source: sum(sizes.values()) for source, sizes in sizes_by_source.items()}
    expected = {}
    for source, target in reference_source_targets(
        totals, dict(zip(sorted(totals), cycle((5, 2, 1)))), 1.5, 2
    ).items():
        full_copies, remainder = divmod(target, totals[source])
        sampled_ids = set(pareto_sample(sizes_by_source[source], uniforms, remainder))
        expected |= {
            doc_id: size * (int(full_copies) + (doc_id in sampled_ids))
            for doc_id, size in sizes_by_source[source].items()
        }
    assert (
        dict(
            collect_sorted_tuples(
                jobs.source_mix(spark, medium_dir).select("doc_id", "taken")
            )
        )
        == expected
    )


def test_repeat_copies_emits_one_row_per_copy(spark):
    plan_df = spark.createDataFrame([(1, 0), (2, 1), (3, 2)], "doc_id int, copies int")
    assert collect_sorted_tuples(repeat_copies(plan_df)) == [
        (2, 1, 1),
        (3, 2, 1),
        (3, 2, 2),
    ]


def test_empty_input_returns_no_rows(spark):
    assert plan_mix(documents(spark, []), [1]).isEmpty()


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="negative"):
        plan_mix(documents(spark, []), [1, -1])
