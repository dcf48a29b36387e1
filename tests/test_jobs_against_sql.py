"""Tests that compare every job expressible in SQL with its DuckDB reference query."""

import pytest

from playlens.jobs import (
    answers,
    answers_sql,
    exploration,
    exploration_sql,
    facts,
    facts_sql,
    handover,
    handover_sql,
    ingest,
    ingest_sql,
    loads,
    loads_sql,
    pages,
    pages_sql,
    recommender,
    recommender_sql,
    sentiment,
    sentiment_sql,
    similar_games,
    similar_games_sql,
)
from playlens.streaming import jobs as streams
from playlens.streaming import jobs_sql as streams_sql
from tests.support import assert_matches_sql

STATEMENTS = {
    ingest.scan_game_dump: ingest_sql.DELIVERED_GAMES,
    ingest.clean_games: ingest_sql.CLEAN_GAMES,
    ingest.recover_game_keys: ingest_sql.DEDUPLICATED_GAMES,
    ingest.normalize_prices: ingest_sql.PARSED_PRICES,
    ingest.parse_release_dates: ingest_sql.PARSED_DATES,
    handover.reviews_csv_round_trip: handover_sql.REVIEWS_AFTER_CSV,
    handover.games_csv_round_trip: handover_sql.GAMES_AFTER_CSV,
    pages.extract_page_fields: pages_sql.PAGE_FIELDS,
    pages.extract_page_prices: pages_sql.PAGE_PRICES,
    pages.incomplete_games: pages_sql.INCOMPLETE_GAMES,
    pages.backfill_from_pages: pages_sql.BACKFILLED_GAMES,
    pages.orphan_items: pages_sql.ORPHAN_ITEMS,
    pages.page_fetch_worklist: pages_sql.PAGE_FETCH_WORKLIST,
    loads.upsert_catalog: loads_sql.MERGED_CATALOG,
    loads.refresh_sentiment_counts: loads_sql.SENTIMENT_COUNT_CHANGES,
    facts.restate_genre_playtime: facts_sql.SLICE_CHANGES,
    answers.genre_playtime: answers_sql.GENRE_PLAYTIME,
    answers.playtime_by_genre_year: answers_sql.PLAYTIME_BY_GENRE_YEAR,
    answers.playtime_by_user_genre: answers_sql.PLAYTIME_BY_USER_GENRE,
    answers.review_counts: answers_sql.REVIEW_COUNTS,
    answers.peak_year_by_genre: answers_sql.PEAK_YEAR_BY_GENRE,
    answers.top_user_by_genre: answers_sql.TOP_USER_BY_GENRE,
    answers.most_recommended_by_year: answers_sql.MOST_RECOMMENDED_BY_YEAR,
    answers.least_recommended_by_year: answers_sql.LEAST_RECOMMENDED_BY_YEAR,
    answers.sentiment_by_year: answers_sql.SENTIMENT_BY_YEAR,
    answers.build_interactions: answers_sql.INTERACTIONS,
    answers.build_answer_tables: answers_sql.ALL_ANSWERS,
    answers.answer_requests: answers_sql.ANSWERED_REQUESTS,
    exploration.profile_columns: exploration_sql.COLUMN_PROFILES,
    exploration.price_summary: exploration_sql.PRICE_SUMMARY,
    exploration.price_by_genre: exploration_sql.PRICE_BY_GENRE,
    exploration.price_by_label: exploration_sql.PRICE_BY_LABEL,
    exploration.top_labels: exploration_sql.TOP_LABELS,
    exploration.label_share: exploration_sql.LABEL_SHARE,
    exploration.keep_significant_labels: exploration_sql.SIGNIFICANT_LABELS,
    exploration.top_developers: exploration_sql.TOP_DEVELOPERS,
    exploration.reviews_with_titles: exploration_sql.REVIEWS_WITH_TITLES,
    exploration.preview_reviews: exploration_sql.FIRST_REVIEWS,
    exploration.review_value_counts: exploration_sql.REVIEW_VALUE_COUNTS,
    exploration.recommend_sentiment_crosstab: exploration_sql.RECOMMEND_SENTIMENT_CROSSTAB,
    exploration.top_title_votes: exploration_sql.TOP_TITLE_VOTES,
    exploration.top_titles_by_sentiment: exploration_sql.TOP_TITLES_BY_SENTIMENT,
    exploration.word_frequencies: exploration_sql.WORD_FREQUENCIES,
    exploration.bigram_frequencies: exploration_sql.BIGRAM_FREQUENCIES,
    exploration.review_collocations: exploration_sql.PHRASES,
    exploration.doubled_word_reviews: exploration_sql.DOUBLED_WORD_REVIEWS,
    exploration.preview_user_items: exploration_sql.FIRST_USER_ITEMS,
    exploration.engaged_plays: exploration_sql.ENGAGED_PLAYS,
    exploration.top_games_by_playtime: exploration_sql.TOP_GAMES_BY_PLAYTIME,
    exploration.top_users_by_library: exploration_sql.TOP_USERS_BY_LIBRARY,
    exploration.top_engaged_users: exploration_sql.TOP_ENGAGED_USERS,
    exploration.game_scorecard: exploration_sql.GAME_SCORECARD,
    exploration.exploration_report: exploration_sql.SECTION_SIZES,
    sentiment.detect_language: sentiment_sql.LANGUAGES,
    sentiment.translate_reviews: sentiment_sql.TRANSLATIONS,
    sentiment.chunk_reviews: sentiment_sql.REVIEW_CHUNKS,
    sentiment.classify_sentiment: sentiment_sql.LEXICON_SCORES,
    sentiment.pool_chunk_scores: sentiment_sql.POOLED_CHUNK_SCORES,
    sentiment.label_review_sentiment: sentiment_sql.LABELLED_REVIEWS,
    sentiment.translation_gain_by_language: sentiment_sql.TRANSLATION_GAIN,
    similar_games.item_corpus: similar_games_sql.ITEM_CORPUS,
    similar_games.tfidf_weights: similar_games_sql.TFIDF_WEIGHTS,
    similar_games.recommend_similar_items: similar_games_sql.SIMILAR_ITEMS,
    similar_games.update_similar_items: similar_games_sql.UPDATED_SIMILAR_ITEMS,
    similar_games.similar_items_for_unreviewed: similar_games_sql.SIMILAR_ITEMS_FOR_UNREVIEWED,
    similar_games.cosine_pairs: similar_games_sql.COSINE_PAIRS,
    similar_games.similar_item_groups: similar_games_sql.SIMILAR_ITEM_GROUPS,
    similar_games.similar_item_exposure: similar_games_sql.SIMILAR_ITEM_EXPOSURE,
    similar_games.recommend_from_liked_items: similar_games_sql.RECOMMENDATIONS_FROM_LIKED_ITEMS,
    similar_games.answer_item_requests: similar_games_sql.ANSWERED_ITEM_REQUESTS,
    similar_games.evaluate_similar_items: similar_games_sql.NEXT_LIKE_HIT_RATES,
    recommender.positive_pairs: recommender_sql.POSITIVE_PAIRS,
    recommender.build_vocabulary: recommender_sql.ENCODED_REVIEWS,
    recommender.coplayed_games: recommender_sql.COPLAYED_GAMES,
    recommender.dot_product_topk: recommender_sql.TOP_DOT_PRODUCTS,
    streams.stream_review_sentiment: streams_sql.YEARLY_SENTIMENT,
    streams.stream_top_games_by_year: answers_sql.TOP_GAMES_BY_YEAR,
    streams.stream_genre_playtime: answers_sql.PLAYTIME_BY_GENRE_YEAR,
    streams.stream_page_updates: pages_sql.PAGE_FIELDS_AND_PRICES,
    streams.stream_answer_requests: streams_sql.HOURLY_TRAFFIC,
}

# Together, these jobs cover every join that is salted when its lookup table is large.
WITH_LOOKUPS = [
    ingest.clean_games,
    answers.answer_requests,
    exploration.reviews_with_titles,
    exploration.keep_significant_labels,
    exploration.price_by_label,
    sentiment.label_review_sentiment,
    similar_games.answer_item_requests,
    recommender.build_vocabulary,
    recommender.coplayed_games,
]


@pytest.mark.parametrize("job", STATEMENTS, ids=lambda job: job.__name__)
def test_job_matches_sql(spark, odd_dir, job):
    assert_matches_sql(job(spark, odd_dir), odd_dir, STATEMENTS[job])


@pytest.mark.parametrize("job", WITH_LOOKUPS, ids=lambda job: job.__name__)
def test_job_matches_sql_without_broadcast_joins(spark, odd_dir, as_if_large, job):
    assert_matches_sql(job(spark, odd_dir), odd_dir, STATEMENTS[job])
