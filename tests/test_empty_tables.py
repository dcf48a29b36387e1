"""Jobs must succeed on empty input. These jobs cover every operator that depends on row counts or data sizes."""

import pytest

from playlens.cli import JOBS
from playlens.schemas import TABLE_SCHEMAS
from tests.support import collect_sorted_tuples, write_table

EXPECTED = {
    "rebuild_from_dumps": [],
    "append_new_reviews": [],
    "refresh_sentiment_counts": [],
    "keep_significant_labels": [],
    "price_summary": [(0, *[None] * 8)],
    "similar_item_groups": [],
    "similar_item_exposure": [],
    "recommend_for_user": [],
    "topk_accuracy": [(k, 0, None, None) for k in (1, 5, 10, 50, 100)],
    "evaluate_recommender_holdout": [],
    "train_label_recommender": [],
    "refresh_release": [],
    "restate_genre_playtime": [],
    "review_collocations": [],
    "coplayed_games": [],
    "train_sentiment_classifier": [],
    "predict_price": [],
    "stream_genre_playtime": [],
    "stream_answer_requests": [],
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in TABLE_SCHEMAS:
        write_table(data_dir, name, [])
    return str(data_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_runs_on_empty_tables(spark, empty_dir, name):
    assert collect_sorted_tuples(JOBS[name](spark, empty_dir)) == EXPECTED[name]
