"""Tests for the CLI, including the seven ``ask`` queries over stored tables."""

import json

import pytest

from playlens.cli import JOBS, main
from playlens.jobs import exploration_sql
from playlens.sources.tables import Tables
from tests.support import assert_matches_sql


@pytest.fixture(scope="module")
def stored(spark, odd_dir, tmp_path_factory):
    tables_dir = str(tmp_path_factory.mktemp("stored"))
    for job in ("build_answer_tables", "recommend_similar_items", "train_embeddings"):
        main(["run", job, "--data", odd_dir, "--out", tables_dir])
    return tables_dir


@pytest.fixture
def ask(stored, capsys):
    def run_ask_command(question, argument):
        capsys.readouterr()
        main(["ask", question, argument, "--tables", stored])
        return json.loads(capsys.readouterr().out)

    return run_ask_command


def test_lists_every_job_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)


def test_run_applies_options_and_writes_report(spark, odd_dir, out_dir):
    main(
        [
            "run",
            "engaged_plays",
            "--data",
            odd_dir,
            "--out",
            out_dir,
            "--set",
            "threshold=500",
        ]
    )
    expected_sql = f"{exploration_sql.ENGAGED_PLAYS} AND playtime_forever > 500"
    assert_matches_sql(
        Tables(spark, out_dir).read("engaged_plays"), odd_dir, expected_sql
    )


def test_rejects_unknown_option(odd_dir):
    with pytest.raises(SystemExit, match="colour"):
        main(["run", "top_labels", "--data", odd_dir, "--set", "colour=red"])


def test_reports_missing_table(spark, tmp_path):
    with pytest.raises(SystemExit, match="'games' is missing"):
        main(["run", "top_labels", "--data", str(tmp_path)])


def test_genre_questions(ask):
    assert ask("peak_year_by_genre", " tied")["entries"] == [
        {"entry": 2010, "name": None, "amount": 0}
    ]
    assert ask("top_user_by_genre", "TIED")["entries"] == [
        {"entry": 2010, "name": "B", "amount": 0}
    ]
    assert not ask("top_user_by_genre", "no such genre")["found"]


@pytest.mark.parametrize(
    "question",
    ["most_recommended_by_year", "least_recommended_by_year", "sentiment_by_year"],
)
def test_year_questions(ask, question):
    response = ask(question, "02009")
    assert (response["subject"], len(response["entries"])) == ("2009", 3)


def test_similar_games_by_id_or_title(ask):
    by_id = ask("recommend_similar_items", "900002")
    by_title = ask("recommend_similar_items", "twin")
    assert by_id | {"matched_by": "title"} == by_title
    assert (by_id["item_id"], by_id["titles"][0]) == (900_002, "Twin")


def test_user_recommendations(ask):
    assert len(ask("recommend_for_user", "007")["titles"]) == 5
    assert ask("recommend_for_user", "07") == {
        "user_id": "07",
        "found": False,
        "titles": [],
    }
