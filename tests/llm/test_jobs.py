"""Integration tests for the report jobs and the corpus pipeline on the sample tables."""

import os
import re
import zlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from tokenizers import Tokenizer

import corpus_pipeline
from playlens.llm import jobs, jobs_sql
from playlens.llm.__main__ import main
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    documents,
    with_clashing_columns,
    split_words,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    physical_plan,
    read_table,
    records,
)

STATEMENTS = {
    jobs.shingle_components: jobs_sql.SHINGLE_COMPONENTS,
    jobs.url_verdicts: jobs_sql.URL_VERDICTS,
    jobs.repeated_passages: jobs_sql.REPEATED_PASSAGES,
    jobs.embedding_duplicates: jobs_sql.EMBEDDING_DUPLICATES,
}


def make_contamination_checker(data_dir):
    items = [
        " ".join(split_words(item["text"]))
        for item in read_table(data_dir, "benchmark")
    ]
    return lambda text: any(item in " ".join(split_words(text)) for item in items)


@pytest.mark.parametrize("job", STATEMENTS, ids=lambda job: job.__name__)
def test_report_matches_sql(spark, medium_dir, job):
    assert_matches_sql(job(spark, medium_dir), medium_dir, STATEMENTS[job])


def test_cli_writes_report(spark, small_dir, out_dir):
    main(["token_counts", "--data", small_dir, "--out", out_dir])
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE))
    )

    def build_expected_row(row):
        count = len(tokenizer.encode(row["text"], add_special_tokens=False))
        return dict(
            doc_id=row["doc_id"],
            n_bytes=len(row["text"].encode()),
            n_tokens=count,
            over_limit=count > 512,
        )

    assert_same_rows(
        read_table(out_dir, "token_counts"),
        map(build_expected_row, read_table(small_dir, "documents")),
    )


def test_quality_classifier_is_accurate_on_held_out_labels(spark, medium_dir):
    rows_by_id = {
        row["doc_id"]: row for row in records(jobs.quality_scores(spark, medium_dir))
    }
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in rows_by_id.items()
    )
    held_out = [
        label
        for label in read_table(medium_dir, "labels")
        if rows_by_id[label["doc_id"]]["held_out"]
    ]
    is_correct = [
        rows_by_id[label["doc_id"]]["predicted"] == label["quality"]
        for label in held_out
    ]
    assert sum(is_correct) > 0.97 * len(is_correct)


def test_detects_benchmark_contamination_without_python_udfs(
    spark, medium_dir, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    report = jobs.benchmark_leaks(spark, medium_dir)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop",
        "".join([*plans, physical_plan(report)]),
    )
    flagged_ids = {row["doc_id"] for row in records(report) if row["contaminated"]}
    is_contaminated = make_contamination_checker(medium_dir)
    verbatim_ids = {
        row["doc_id"]
        for row in read_table(medium_dir, "documents")
        if is_contaminated(row["text"])
    }
    assert verbatim_ids and verbatim_ids <= flagged_ids
    assert len(flagged_ids) < 1.5 * len(verbatim_ids)


def test_pipeline_applies_every_stage(spark, medium_dir, monkeypatch):
    stage_inputs = []

    def with_input_capture(stage):
        def run(spark, docs, data_dir):
            stage_inputs.append({row["doc_id"]: row for row in records(docs)})
            return stage(spark, docs, data_dir)

        return run

    stages = [
        (name, with_input_capture(stage)) for name, stage in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    mix = records(corpus_pipeline.run(spark, medium_dir))
    raw, quality_filtered, trimmed, deduped, decontaminated = stage_inputs
    assert (
        raw.keys()
        > quality_filtered.keys()
        > trimmed.keys()
        > deduped.keys()
        > decontaminated.keys()
    )
    assert all(
        list(row) == list(raw[doc_id])
        for stage_input in stage_inputs
        for doc_id, row in stage_input.items()
    )

    labels = read_table(medium_dir, "labels")
    assert sum(
        (label["doc_id"] in quality_filtered) == label["quality"] for label in labels
    ) > 0.97 * len(labels)
    assert all(row["n_chars"] == len(row["text"]) for row in trimmed.values())
    assert len({row["text"] for row in deduped.values()}) == len(deduped)
    assert not any(
        map(
            make_contamination_checker(medium_dir),
            (row["text"] for row in decontaminated.values()),
        )
    )
    assert all(
        row["text"] == decontaminated[row["doc_id"]]["text"] and row["copy"] <= 2
        for row in mix
    )
    total_words = sum(len(split_words(row["text"])) for row in decontaminated.values())
    assert sum(row["size"] for row in mix) == pytest.approx(1.5 * total_words, rel=0.02)


@pytest.mark.parametrize(
    "name, stage",
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_stage_handles_edge_case_rows(spark, small_dir, name, stage):
    sample = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_table(small_dir, "documents")
    ]
    long_text = " ".join(f"word{i}" for i in range(100_000))
    edge_case_rows = [
        (-1 - i, text, None) for i, text in enumerate([*EDGE_CASE_TEXTS, long_text])
    ]
    rows = [*sample, *edge_case_rows, (None, sample[0][1], None)]
    actual = records(
        stage(
            spark,
            with_clashing_columns(documents(spark, rows * 2), "copy", "score"),
            small_dir,
        )
    )
    assert_clashing_columns_preserved(actual)
    id_counts = Counter(row["doc_id"] for row in actual)
    text_by_id = {row["doc_id"]: row["text"] for row in actual}
    assert all(
        text_by_id.get(doc_id, text) == text
        for doc_id, text, _ in [*edge_case_rows, rows[-1]]
    )
    if name == "source_mixing":
        assert set(id_counts.values()) <= {2, 4} and id_counts.keys().isdisjoint(
            {-1, -2, -3}
        )
        assert {row["copy"] for row in actual} == {1, 2}
    else:
        assert set(id_counts.values()) == {2} and {
            (row["copy"], row["score"]) for row in actual
        } == {("mine", "mine")}
        assert (
            id_counts[-1] == id_counts[-2]
            and id_counts[None] >= id_counts[sample[0][0]]
        )
        assert name == "quality_classifier" or id_counts.keys() >= {
            None,
            *(doc_id for doc_id, _, _ in edge_case_rows),
        }


def test_pipeline_runs_on_empty_tables(spark, small_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        schema = pq.read_schema(Path(small_dir, f"{name}.parquet"))
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
