"""Tests for parallel processing of files that Spark treats as unsplittable: gzipped dumps and multiline CSV."""

import csv
import gzip
import json
import random
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from playlens.jobs import handover, handover_sql
from playlens.operators.sizing import spread
from playlens.plans import dumps
from playlens.sources import csv_records
from playlens.sources.csv_files import read_csv
from playlens.sources.scratch import materialize
from playlens.sources.tables import Tables
from playlens.sources.text_lines import read_lines
from tests.support import (
    assert_matches_sql,
    largest_partition_fraction,
    physical_plan,
    settings,
    count_shuffled_rows,
    collect_sorted_tuples,
)

NOTES_SCHEMA = "id int, text string, day date"
EDGE_CASE_TEXTS = [
    "a\nb",
    "\n",
    "\n\n\n",
    '"',
    '""\n""',
    'say "hi",\n"you"',
    "a\\",
    '\\"\n',
    "#a\n#b",
    " x ",
    "\0",
    "😀\né",
]


def make_split_settings(split_bytes):
    return {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.files.openCostInBytes": "1",
    }


def write_notes(path, rows, line_end="\n", header=("id", "text", "day")):
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_end).writerows([header, *rows])
    return str(path)


def test_large_gzip_file_is_parsed_in_parallel_and_preserves_line_numbers(
    spark, tmp_path
):
    rng = random.Random(1)
    lines = [json.dumps({"id": i, "title": str(rng.random())}) for i in range(1, 3001)]
    (tmp_path / "game_dump.json.gz").write_bytes(
        compressed := gzip.compress("\n".join(lines).encode())
    )

    def parse_and_materialize(df):
        return dumps.materialize_parsed_dump(
            dumps.parse_game_dump(df).withColumn("task", F.spark_partition_id())
        )

    with settings(spark, make_split_settings(len(compressed) // 2)):
        actual = collect_sorted_tuples(
            Tables(spark, tmp_path)
            .read_dump("game_dump", parse_and_materialize)
            .select("line_no", "game_id", "task")
        )
    assert [row[:2] for row in actual] == [(i, i) for i in range(1, 3001)]
    assert (
        max(Counter(partition_id for _, _, partition_id in actual).values()) < 3000 / 8
    )


def test_shuffles_only_lines_from_oversized_files(spark, tmp_path):
    line_counts = {"a.txt": 2000, "b.txt.gz": 3000, "c.txt.gz": 10}
    for name, n_lines in line_counts.items():
        content = "\n".join(f"{name} {i}" for i in range(n_lines)).encode()
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )

    def check_shuffle_and_materialize(df):
        df.collect()
        assert count_shuffled_rows(df, "line") == 3000
        return materialize(df)

    with settings(spark, make_split_settings(8000)):
        actual = collect_sorted_tuples(
            read_lines(spark, str(tmp_path), check_shuffle_and_materialize)
        )
    assert actual == list(
        enumerate(
            (
                f"{name} {i}"
                for name, n_lines in line_counts.items()
                for i in range(n_lines)
            ),
            1,
        )
    )


def test_repartitioning_depends_on_split_count_not_input_size(spark, tmp_path):
    content = random.Random(2).randbytes(10**6).hex("\n", 40).encode()
    (tmp_path / "a.txt").write_bytes(content)
    (tmp_path / "a.txt.gz").write_bytes(gzip.compress(content))
    with settings(spark, make_split_settings(10_000)):
        assert "Exchange" not in physical_plan(
            spread(spark.read.text(str(tmp_path / "a.txt")))
        )
        assert "Exchange" in physical_plan(
            spread(spark.read.text(str(tmp_path / "a.txt.gz")))
        )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["lf", "crlf"])
def test_parallel_read_of_large_csv_matches_single_task_read(spark, tmp_path, line_end):
    rng = random.Random(3)
    texts = rng.choices([*EDGE_CASE_TEXTS, "", "a\r\nb", "a\rb"], k=1500)
    texts += ['looks like rows\n7,"x",2016-01-01\n' * 300, "last"]
    rows = [
        (i, text, rng.choice(["2016-02-29", "", "soon"]))
        for i, text in enumerate(texts)
    ]
    path = write_notes(tmp_path / "notes.csv", [*rows[:9], (), *rows[9:]], line_end)
    single_task_rows = collect_sorted_tuples(read_csv(spark, path, NOTES_SCHEMA))
    with settings(
        spark,
        make_split_settings(3000)
        | {"spark.sql.execution.arrow.maxRecordsPerBatch": "150"},
    ):
        df = read_csv(spark, path, NOTES_SCHEMA)
        assert collect_sorted_tuples(df) == single_task_rows
        assert count_shuffled_rows(df, "text") < 0.05 * len(rows)
        assert largest_partition_fraction(df) < 0.15
    assert [
        row[1]
        for row in single_task_rows
        if row[1] in EDGE_CASE_TEXTS and row[1] != "a\nb"
    ] == [text for text in texts if text in EDGE_CASE_TEXTS and text != "a\nb"]


def test_large_small_and_compressed_csv_files_are_each_read_once(spark, tmp_path):
    rows = [(i, f"two\nlines {i}", None) for i in range(903)]
    for name, file_rows in (
        ("a", rows[:300]),
        ("b", rows[300:600]),
        ("c", rows[600:603]),
        ("d", []),
    ):
        write_notes(tmp_path / f"{name}.csv", file_rows)
    csv_text = "id,text,day\n" + "".join(
        f'{i},"{text}",\n' for i, text, _ in rows[603:]
    )
    (tmp_path / "e.csv.gz").write_bytes(gzip.compress(csv_text.encode()))
    with settings(spark, make_split_settings(1000)):
        assert (
            collect_sorted_tuples(read_csv(spark, str(tmp_path), NOTES_SCHEMA)) == rows
        )


def test_csv_records_stay_intact_if_split_size_changes_after_planning(spark, tmp_path):
    rows = [(i, "a\nb\nc", None) for i in range(400)]
    with settings(spark, make_split_settings(1000)):
        df = read_csv(spark, write_notes(tmp_path / "notes.csv", rows), NOTES_SCHEMA)
    assert collect_sorted_tuples(df) == rows


def test_large_csv_with_mismatched_header_fails(spark, tmp_path):
    (tmp_path / "notes.csv").write_text("id,words,day\n" + "1,a,\n" * 300)
    with settings(spark, make_split_settings(1000)), pytest.raises(
        PySparkException, match="header does not conform"
    ):
        read_csv(spark, str(tmp_path), NOTES_SCHEMA).collect()


def test_malformed_quotes_parse_identically_in_split_and_unsplit_files(spark, tmp_path):
    # The fields with malformed quoting are synthetic test data.
    rng = random.Random(4)
    fields = [
        '5" disk',
        'a""b',
        'end"',
        '"early" close',
        '"a"b"c',
        '"two\nlines"',
        '"x\n5"" disk\n"',
        ' "padded',
        "a",
    ]
    fuzzed_fields = [
        "".join(rng.choices('"",,\n ab', k=rng.randrange(9))) for _ in range(1500)
    ]
    lines = [
        f"{i},{field},"
        for i, field in enumerate(rng.choices(fields, k=1500) + fuzzed_fields)
    ]
    (tmp_path / "notes.csv").write_text(
        "\n".join(["id,text,day", *lines, '9999,closed",', ""])
    )
    single_task_rows = collect_sorted_tuples(
        read_csv(spark, str(tmp_path), NOTES_SCHEMA)
    )
    with settings(
        spark,
        make_split_settings(2500)
        | {"spark.sql.execution.arrow.maxRecordsPerBatch": "70"},
    ):
        assert (
            collect_sorted_tuples(read_csv(spark, str(tmp_path), NOTES_SCHEMA))
            == single_task_rows
        )
    assert {'5" disk', "two\nlines"} <= {text for _, text, _ in single_task_rows}


def test_large_gzipped_csv_is_parsed_in_parallel(
    spark, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr(csv_records, "LINES_PER_SPLIT", 40)
    texts = [*random.Random(5).choices(EDGE_CASE_TEXTS, k=2000), "long\n" * 300]
    rows = [(i, text, None) for i, text in enumerate(texts)]
    write_notes(tmp_path / "notes.csv", rows)
    (gzip_path := tmp_path / "notes.csv.gz").write_bytes(
        gzip.compress((tmp_path / "notes.csv").read_bytes())
    )
    with settings(spark, make_split_settings(3000)):
        df = read_csv(spark, str(gzip_path), NOTES_SCHEMA)
        assert collect_sorted_tuples(df) == rows
        assert largest_partition_fraction(df) < 0.25


def test_reviews_round_trip_through_split_csv_files(spark, odd_dir):
    with settings(spark, make_split_settings(30_000)):
        assert_matches_sql(
            handover.reviews_csv_round_trip(spark, odd_dir),
            odd_dir,
            handover_sql.REVIEWS_AFTER_CSV,
        )
