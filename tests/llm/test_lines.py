"""Tests for line deduplication against a sequential reference implementation."""

import random

import pytest

from playlens.llm import jobs
from playlens.llm.lines import drop_repeated_lines, remove_repeated_lines
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, positions_to_spans, documents, only
from tests.support import assert_same_rows, read_table, records


def reference_line_dedup(rows, window):
    def get_windows(text):
        content_lines = [
            (i, line.strip(" \t\v\f\r"))
            for i, line in enumerate((text or "").split("\n"))
        ]
        content_lines = [(i, line) for i, line in content_lines if line]
        return [
            tuple(zip(*content_lines[start : start + window]))
            for start in range(len(content_lines) - window + 1)
        ]

    first_seen = {}
    for doc_id, text in rows:
        for indices, lines in get_windows(text) if doc_id is not None else []:
            first_seen[lines] = min(
                (doc_id, indices[0]), first_seen.get(lines, (doc_id, indices[0]))
            )
    for doc_id, text in rows:
        duplicate_windows = [
            indices
            for indices, lines in get_windows(text)
            if doc_id is not None and first_seen[lines] < (doc_id, indices[0])
        ]
        removed = {
            i
            for indices in duplicate_windows
            for i in range(indices[0], indices[-1] + 1)
        }
        lines = text.split("\n") if text else []
        deduped_text = text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        yield dict(
            doc_id=doc_id,
            text=deduped_text,
            n_lines=len(lines),
            n_removed=len(removed),
            removed=positions_to_spans(removed),
        )


@pytest.mark.parametrize("window", [1, 3])
def test_line_dedup_matches_reference(spark, window):
    rng = random.Random(1)
    line_pool = [
        "alpha",
        " alpha\r",
        "beta",
        "Beta",
        "gamma é",
        "",
        "  ",
        "delta",
        "epsilon",
    ]
    texts = ["\n".join(rng.choices(line_pool, k=rng.randrange(12))) for _ in range(150)]
    texts += [f"post {i}\nshare\nlike\nsubscribe\nend {i}" for i in range(80)]
    texts += [
        "\n".join(map(str, range(start, 20_000, step)))
        for start, step in ((0, 1), (9000, 1), (0, 2))
    ]
    texts += ["same\n" * 6, *EDGE_CASE_TEXTS]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += [
        *rows[:20],
        (2**62, texts[160]),
        (2**62, "own\n" + texts[161]),
        (None, texts[160]),
    ]
    result_df = remove_repeated_lines(documents(spark, rows).drop("source"), window)
    assert_same_rows(result_df, reference_line_dedup(rows, window))


def test_drops_only_documents_emptied_by_dedup(spark, as_if_large):
    texts = ["a\nb\nc", "a\nb\nc\n", "x\na\nb\nc\ny", "a\nb", "", None]
    docs = corpus.with_clashing_columns(documents(spark, enumerate(texts)), "removed")
    deduped_df = drop_repeated_lines(docs)
    assert deduped_df.columns == docs.columns
    actual = records(deduped_df)
    expected = {0: "a\nb\nc", 2: "x\ny", 3: "a\nb", 4: "", 5: None}
    assert_same_rows(
        only(actual, "doc_id", "text"),
        [dict(doc_id=doc_id, text=text) for doc_id, text in expected.items()],
    )
    corpus.assert_clashing_columns_preserved(actual)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).isEmpty()


def test_report_matches_reference_on_sample_documents(spark, medium_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_table(medium_dir, "documents")]
    assert_same_rows(
        jobs.repeated_lines(spark, medium_dir), reference_line_dedup(rows, 3)
    )
