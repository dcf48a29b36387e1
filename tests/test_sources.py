"""Tests for text and CSV I/O, table directories, versioned tables and scratch storage."""

import csv
import gzip
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from playlens.jobs.answers import build_answer_tables
from playlens.jobs.handover import games_csv_round_trip
from playlens.sources import files, scratch, versioned
from playlens.sources.tables import Tables
from playlens.sources.text_lines import read_lines
from playlens.sources.versioned import UpsertRule
from tests.support import (
    Stopped,
    settings,
    stopping_before_commit,
    collect_sorted_tuples,
    write_table,
)


@pytest.fixture
def folder(spark, out_dir):
    return Tables(spark, out_dir)


def test_read_lines_preserves_order_across_splits_and_compression(spark, tmp_path):
    parts = [
        [f"{name} é {i}" for i in range(size)]
        for name, size in (("a", 3), ("b", 900), ("c", 200))
    ]
    parts[0] += ["", "carriage\rreturn"]
    (tmp_path / "a.txt").write_bytes("\n".join(parts[0]).encode())
    (tmp_path / "b.txt").write_bytes("\n".join(parts[1]).encode() + b"\n")
    (tmp_path / "c.txt.gz").write_bytes(gzip.compress("\n".join(parts[2]).encode()))
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        assert collect_sorted_tuples(read_lines(spark, str(tmp_path))) == list(
            enumerate(sum(parts, []), 1)
        )


def test_read_dump_preserves_line_numbers_when_decoded_rows_are_shuffled(
    spark, tmp_path
):
    (tmp_path / "review_dump.txt").write_text(
        "\n".join("x" * length for length in range(1, 301))
    )

    def materialize_lengths(lines):
        return scratch.materialize(
            lines.repartition(3).selectExpr("*", "length(line) AS length").drop("line")
        )

    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "9000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        assert collect_sorted_tuples(
            Tables(spark, tmp_path).read_dump("review_dump", materialize_lengths)
        ) == [(n, n) for n in range(1, 301)]


def test_csv_round_trip_preserves_edge_case_strings(spark, folder):
    texts = [
        "a\rb",
        "a\r\nb",
        "\n",
        " x ",
        '"',
        '""',
        '\\"',
        "a\\",
        "#a",
        "\0",
        "\ufeffa",
        "NA",
        "null",
        "a,b",
        "😀",
    ]
    rows = [
        (text, i, date(1500 + 40 * i, 1, 1))
        for i, text in enumerate([*texts, "x" * 2_000_000])
    ]
    df = spark.createDataFrame(
        [*rows, ("", -1, None), (None, None, None)], "text string, number int, day date"
    )
    assert set(collect_sorted_tuples(folder.write_csv("texts", df))) == {
        *rows,
        (None, -1, None),
        (None, None, None),
    }


def test_csv_is_readable_by_other_tools_and_overwritten_on_rerun(
    spark, folder, out_dir
):
    df = spark.createDataFrame(
        [('say "hi"', ["A", "it's", None]), ("b", None)],
        "title string, tags array<string>",
    )
    for _ in range(2):
        folder.write_csv("games", df.coalesce(1))
    (part_file,) = Path(out_dir, "games.csv").glob("*.csv")
    lines = part_file.read_text().splitlines()
    assert list(csv.reader(lines)) == [
        ["title", "tags"],
        ['say "hi"', """['A', "it's", None]"""],
        ["b", ""],
    ]
    with pytest.raises(ValueError, match="overwritten while it is read"):
        games_csv_round_trip(spark, out_dir, f"{out_dir}/.")
    assert collect_sorted_tuples(folder.read("games")) == collect_sorted_tuples(df)


def test_missing_table_error_includes_table_name(folder):
    with pytest.raises(FileNotFoundError, match="'games' is missing"):
        folder.read("games")


def test_schema_validation_reports_type_mismatches_and_missing_columns(spark, folder):
    folder.write(
        "user_items",
        spark.createDataFrame(
            [("1", "a", 2)], "id string, item_name string, playtime int"
        ),
    )
    with pytest.raises(
        ValueError,
        match="id should be bigint but is string.*user_id should be string but is missing",
    ):
        folder.check("user_items")
    folder.check("user_items", "item_name")


def test_versioned_table_shadows_unversioned_table_and_preserves_reader_snapshots(
    spark, folder, out_dir
):
    write_table(out_dir, "stop_words", [{"token": "plain"}])
    table = folder.versioned("stop_words")
    snapshot_df = table.replace(
        folder.read("stop_words").selectExpr("upper(token) AS token")
    )
    table.append(spark.createDataFrame([("more",)], "token string"))
    assert collect_sorted_tuples(folder.read("stop_words")) == [("PLAIN",), ("more",)]
    table.replace(table.read().filter("token = 'more'"))
    assert (
        collect_sorted_tuples(snapshot_df),
        collect_sorted_tuples(table.read()),
    ) == ([("PLAIN",)], [("more",)])


def test_uncommitted_write_is_not_visible(spark, folder, monkeypatch):
    table = folder.versioned("numbers")
    table.replace(spark.range(1), step=1)
    with stopping_before_commit(monkeypatch, "numbers", 2), pytest.raises(Stopped):
        table.append(spark.range(1, 2), step=2)
    assert (collect_sorted_tuples(table.read()), table.notes()) == ([(0,)], {"step": 1})
    table.append(spark.range(1, 2), step=2)
    assert collect_sorted_tuples(table.read()) == [(0,), (1,)]


def test_append_rejects_schema_mismatch(spark, folder):
    table = folder.versioned("numbers")
    table.replace(spark.range(1))
    with pytest.raises(ValueError, match="columns and types"):
        table.append(spark.range(1).toDF("other"))


def test_upsert_keeps_latest_row_per_key_across_compaction(spark, folder, monkeypatch):
    monkeypatch.setattr(versioned, "PARTS_PER_MERGE", 2)
    table = folder.versioned("latest")
    rule = UpsertRule(["key"], ["time"], latest=True)
    for rows in (
        [("a", 5), ("b", 1)],
        [("a", 2)],
        [("b", 3), (None, 1)],
        [("b", 2), (None, 4)],
        [("a", 1)],
    ):
        table.upsert(
            spark.createDataFrame(rows, "key string, time int").coalesce(1), rule
        )
    assert collect_sorted_tuples(table.read()) == [(None, 4), ("a", 5), ("b", 3)]
    assert len(table.folders()) <= 2


def test_discard_superseded_only_deletes_versions_written_by_same_instance(
    spark, folder
):
    previous_run_df = folder.versioned("numbers").replace(spark.range(1))
    table = folder.versioned("numbers")
    snapshots = [table.replace(spark.range(1)) for _ in range(3)]
    table.discard_superseded(keep_versions=2)
    assert [
        files.exists(spark, df.inputFiles()[0]) for df in (previous_run_df, *snapshots)
    ] == [True, False, True, True]


def test_release_is_atomic_and_interrupted_draft_is_resumed_or_ignored(
    spark, folder, out_dir
):
    def make_range_builder(*args):
        return lambda: spark.range(*args)

    def interrupt_after_append(inputs, build_df):
        with pytest.raises(Stopped), folder.publishing(inputs) as draft:
            draft.append("log", build_df)
            raise Stopped

    with folder.publishing() as draft:
        draft.replace("log", make_range_builder(1))
        draft.replace("total", make_range_builder(1))
    reader = Tables(spark, out_dir)
    interrupt_after_append("given up", make_range_builder(7, 8))
    interrupt_after_append("taken up", make_range_builder(1, 2))
    assert collect_sorted_tuples(Tables(spark, out_dir).read("log")) == [(0,)]
    with folder.publishing("taken up") as draft:
        draft.append("log", pytest.fail)
        draft.replace("total", make_range_builder(1, 2))
    assert [collect_sorted_tuples(folder.read(name)) for name in ("log", "total")] == [
        [(0,), (1,)],
        [(1,)],
    ]
    assert [collect_sorted_tuples(reader.read(name)) for name in ("log", "total")] == [
        [(0,)],
        [(0,)],
    ]
    with pytest.raises(ValueError, match="part of the release"):
        folder.write("log", spark.range(1))


def test_job_cleans_up_temporary_tables_after_writing_output(spark, small_dir, out_dir):
    shared_dir = Path(scratch.get_shared_folder(spark).removeprefix("file:"))
    paths_before = set(shared_dir.rglob("playlens-temporary-*"))
    assert not build_answer_tables(spark, small_dir, out_dir).isEmpty()
    assert set(shared_dir.rglob("playlens-temporary-*")) == paths_before


def test_intermediate_results_are_written_to_shared_dir(spark):
    shared_dir = scratch.get_shared_folder(spark).removeprefix("file:")
    assert all(
        shared_dir in path for path in scratch.materialize(spark.range(3)).inputFiles()
    )


def test_only_short_lived_results_are_deleted_on_scope_exit(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.short_lived() as retain:
        scoped_df = scratch.materialize(spark.range(3))
        retained_df = retain(scoped_df)
    assert [
        files.exists(spark, df.inputFiles()[0])
        for df in (outer_df, scoped_df, retained_df)
    ] == [True, False, True]


def test_local_mode_creates_checkpoint_dir_only_if_not_configured():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    configured_dir = scratch.get_shared_folder(
        SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///x"}
        )
    )
    default_dir = scratch.get_shared_folder(
        SimpleNamespace(sparkContext=context, conf={})
    )
    assert (configured_dir, checkpoint_dirs) == (
        "hdfs:///x",
        [configured_dir, default_dir],
    )
    assert Path(default_dir).is_dir()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
