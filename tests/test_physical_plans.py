"""Tests for physical plan properties that determine performance on large tables."""

import re

import pytest

from playlens.cli import JOBS
from playlens.jobs import inputs
from playlens.plans import language, pages, playtime, sentiment, yearly
from playlens.sources.scratch import materialize
from playlens.sources.tables import Tables
from tests.support import physical_plan


@pytest.fixture
def plan_of(spark, small_dir):
    return lambda job: physical_plan(JOBS[job](spark, small_dir))


@pytest.fixture
def read(spark, small_dir):
    return Tables(spark, small_dir).read


def scanned_columns(plan):
    return [
        set(re.findall(r"(\w+)#", columns))
        for columns in re.findall(r"FileScan parquet \[(.*?)\]", plan)
    ]


def shuffled_columns(df):
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return [
        set(re.findall(r"(\w+)#", columns))
        for columns in re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    ]


@pytest.mark.parametrize(
    "job",
    [
        "label_share",
        "price_summary",
        "game_scorecard",
        "bigram_frequencies",
        "detect_language",
        "translate_reviews",
        "classify_sentiment",
        "tfidf_weights",
    ],
)
def test_job_uses_no_python_udfs_and_only_equi_joins(plan_of, job):
    assert not re.search("Python|InArrow|InPandas|Cartesian|NestedLoop", plan_of(job))


@pytest.mark.parametrize(
    "job",
    [
        "flatten_review_dump",
        "recover_game_keys",
        "extract_page_fields",
        "top_title_votes",
    ],
)
def test_parsing_udf_is_evaluated_once(plan_of, job):
    assert plan_of(job).count("EvalPython") == 1


def test_top_games_pushes_down_recommend_filter_and_prunes_columns(read):
    plan = physical_plan(yearly.top_games_by_year(read("reviews"), read("games"), True))
    assert "EqualTo(recommend,true)" in plan
    assert scanned_columns(plan) == [
        {"user_id", "posted", "item_id", "recommend"},
        {"id", "title"},
    ]


def test_fetch_worklist_does_not_scan_html(plan_of):
    assert not any(
        "html" in columns for columns in scanned_columns(plan_of("page_fetch_worklist"))
    )


def test_library_rows_are_partially_aggregated_before_shuffle(read, as_if_large):
    plan = physical_plan(playtime.peak_year_by_genre(read("user_items"), read("games")))
    above_library_scan = plan[: plan.index("FileScan")]
    assert above_library_scan.rindex("partial_sum") > above_library_scan.rindex(
        "Exchange"
    )


@pytest.mark.parametrize(
    "job", ["reviews_with_titles", "playtime_by_user_genre", "game_scorecard"]
)
def test_no_large_table_is_broadcast(plan_of, as_if_large, job):
    # Hot-key lists (LocalTableScan) and Bloom filters (bit_or) are bounded in size, so both are safe to broadcast.
    broadcast_sources = re.findall(
        r"BroadcastExchange.*?(\w*Scan|bit_or)", plan_of(job), re.DOTALL
    )
    assert set(broadcast_sources) <= {"LocalTableScan", "bit_or"}


def test_translate_and_label_scans_text_once_without_shuffling_it(
    spark, small_dir, as_if_large, monkeypatch
):
    monkeypatch.setattr(language, "spread", lambda df, *keys: df)
    tables = Tables(spark, small_dir)
    labelled = sentiment.translate_and_label(
        tables.read("reviews"),
        inputs.glossary(tables),
        inputs.load_sentiment_model(tables),
    )
    assert (
        sum("review" in columns for columns in scanned_columns(physical_plan(labelled)))
        == 1
    )
    assert not any(
        columns & {"review", "text", "tokens"} for columns in shuffled_columns(labelled)
    )


def test_pages_are_prefiltered_before_html_is_shuffled(read, as_if_large):
    latest_pages = pages.get_latest_pages(read("store_pages"), wanted=read("games"))
    assert (
        sum(
            "html" in columns
            for columns in scanned_columns(physical_plan(latest_pages))
        )
        == 1
    )
    assert sum("html" in columns for columns in shuffled_columns(latest_pages)) == 1
    above_html_scan = physical_plan(latest_pages).partition("FileScan")[0]
    assert above_html_scan.rindex("_word") > above_html_scan.rindex(
        "Exchange hashpartitioning"
    )


def test_library_names_are_filtered_to_ranked_games_before_aggregation(read):
    plan = physical_plan(
        yearly.top_games_by_year(
            read("reviews"), read("games"), False, read("user_items")
        )
    )
    assert plan.index("LeftSemi") > plan.rindex("Aggregate")


def test_top_user_by_genre_scans_libraries_twice(read, monkeypatch):
    monkeypatch.setattr(
        playtime,
        "lookup_join",
        lambda facts, lookup, on, how="inner": facts.join(lookup, on, how),
    )
    plans = []
    monkeypatch.setattr(
        playtime,
        "materialize",
        lambda df: plans.append(physical_plan(df)) or materialize(df),
    )
    plans.append(
        physical_plan(playtime.top_user_by_genre(read("user_items"), read("games")))
    )
    assert (
        sum(
            "playtime_forever" in columns for columns in scanned_columns("".join(plans))
        )
        == 2
    )
