"""Tests for the partitioned playtime fact table: incremental rewrites and partition pruning."""

import json
from datetime import date
from pathlib import Path

import pytest

from playlens.jobs import answers_sql, facts_sql, loads_sql
from playlens.jobs.facts import read_playtime_facts, restate_genre_playtime
from tests.support import (
    Stopped,
    assert_matches_sql,
    get_executed_plan_nodes,
    physical_plan,
    stopping_before_commit,
    collect_sorted_tuples,
    versions,
    write_table,
)

EDGE_CASE_GENRES = [
    "action",
    " Action",
    "007",
    "a/b=c%20*",
    "Ролевые",
    "long " * 100,
    "__HIVE_DEFAULT_PARTITION__",
]
LIBRARIES = [
    dict(id=game_id, item_name="x", playtime_forever=10, user_id=user)
    for game_id in range(1, 8)
    for user in "ab"
]


def make_game_dump(games):
    def make_row(game_id, genres, year):
        values = dict(
            id=game_id,
            title="x",
            url="x",
            genres=genres,
            price=1,
            developer="x",
            release_date=f"{year}-05-01",
        )
        return dict(line_no=game_id, line=json.dumps(values))

    return [
        make_row(game_id, *genres_and_year)
        for game_id, genres_and_year in games.items()
    ]


@pytest.fixture
def folder(tmp_path):
    existing = {
        1: (["Action", *EDGE_CASE_GENRES], 2010),
        2: (["Indie"], 2010),
        3: (["Indie"], 2011),
        4: (["Racing"], 2012),
        5: (["Sports"], 2012),
        6: (["RPG", "Casual"], 2013),
        9: (["Action"], 2010),
    }
    # Games 2 and 3 swap partitions, 4 changes year, 5 has a duplicate genre, 6 only reorders its genres,
    # 7 is new, and 9 has no owners.
    updates = {
        2: existing[3],
        3: existing[2],
        4: (["Racing"], 2014),
        5: (["Sports"] * 2, 2012),
        9: (["Puzzle"], 2010),
    }
    updates |= {6: (["Casual", "RPG"], 2013), 7: (["Free to Play"], 2015)}
    games = [
        dict(id=game_id, genres=genres, release_date=date(year, 1, 1))
        for game_id, (genres, year) in existing.items()
    ]
    for name, rows in (
        ("games", games),
        ("user_items", LIBRARIES),
        ("game_dump", make_game_dump(updates)),
    ):
        write_table(tmp_path / "data", name, rows)
    return write_table(tmp_path / "data", "store_pages", [])


def get_fact_file_mtimes(out_dir):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(out_dir, "release/tables/playtime_facts").rglob("*.parquet")
    }


def count_files_read(df):
    df.collect()
    scans = [
        node
        for node in get_executed_plan_nodes(df)
        if node.nodeName().startswith("Scan")
    ]
    return sum(scan.metrics().apply("numFiles").value() for scan in scans)


def test_rewrites_only_changed_partitions_and_commits_atomically(
    spark, folder, out_dir, monkeypatch
):
    with stopping_before_commit(monkeypatch, "playtime_catalog", 2), pytest.raises(
        Stopped
    ):
        restate_genre_playtime(spark, folder, out_dir)
    before = get_fact_file_mtimes(out_dir)
    with stopping_before_commit(monkeypatch, "release", 2), pytest.raises(Stopped):
        restate_genre_playtime(spark, folder, out_dir)
    assert_matches_sql(
        read_playtime_facts(spark, out_dir), folder, answers_sql.GENRE_PLAYTIME
    )

    for _ in range(2):
        report = restate_genre_playtime(spark, folder, out_dir)
        assert_matches_sql(report, folder, facts_sql.SLICE_CHANGES)
    assert collect_sorted_tuples(report.filter("change <> 'unchanged'")) == [
        ("Free to Play", 2015, 0, 0, 2, 20, "added"),
        ("Indie", 2010, 2, 20, 2, 20, "changed"),
        ("Indie", 2011, 2, 20, 2, 20, "changed"),
        ("Racing", 2012, 2, 20, 0, 0, "removed"),
        ("Racing", 2014, 0, 0, 2, 20, "added"),
        ("Sports", 2012, 2, 20, 4, 40, "changed"),
    ]
    restated_sql = answers_sql.genre_playtime(f"({loads_sql.MERGED_CATALOG})")
    assert_matches_sql(read_playtime_facts(spark, out_dir), folder, restated_sql)
    after = get_fact_file_mtimes(out_dir)
    assert (
        before.items() <= after.items(),
        len(after) - len(before),
        versions(out_dir, "release"),
    ) == (True, 5, 2)

    for genre in EDGE_CASE_GENRES:
        filtered_df = read_playtime_facts(spark, out_dir, genre=genre)
        assert (count_files_read(filtered_df), collect_sorted_tuples(filtered_df)) == (
            1,
            [(user, 1, genre, 2010, 10) for user in "ab"],
        )
    assert count_files_read(read_playtime_facts(spark, out_dir, year=2013)) == 2
    filtered_df = read_playtime_facts(spark, out_dir).filter(
        "genre IN ('Indie', 'Racing') AND year > 2010"
    )
    assert count_files_read(filtered_df) == 2
    assert "DataFilters: []" in physical_plan(
        filtered_df
    ) and "PartitionFilters: []" not in physical_plan(filtered_df)


def test_subsequent_load_with_changed_libraries_uses_restated_catalog(
    spark, folder, out_dir
):
    restate_genre_playtime(spark, folder, out_dir)
    write_table(folder, "game_dump", make_game_dump({7: (["Racing"], 2014)}))
    write_table(folder, "user_items", LIBRARIES[::2])
    assert collect_sorted_tuples(
        restate_genre_playtime(spark, folder, out_dir).filter("change <> 'unchanged'")
    ) == [
        ("Free to Play", 2015, 1, 10, 0, 0, "removed"),
        ("Racing", 2014, 1, 10, 2, 20, "changed"),
    ]


def test_missing_fact_table_error_includes_table_name(spark, out_dir):
    with pytest.raises(FileNotFoundError, match="playtime_facts"):
        read_playtime_facts(spark, out_dir)
