"""Streaming entry points. Each applies a batch job's logic incrementally to new files.

``arrivals`` specifies the directory to watch; if omitted, the stored table in ``data_dir`` is replayed. Late data
is never dropped, so there are no watermarks. Results do not depend on batch boundaries, arrival order or restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.functions.numbers import PAGE_PRICE_DIVISOR
from playlens.functions.text import hash_columns
from playlens.jobs import inputs
from playlens.jobs.answers import store_answers
from playlens.operators.sizing import spread
from playlens.plans import answers, dumps, pages, playtime, reviews, sentiment, yearly
from playlens.sources.scratch import materialize
from playlens.sources.tables import Tables
from playlens.sources.versioned import UpsertRule
from playlens.streaming.arrivals import (
    ROCKSDB_STATE_SETTINGS,
    FileSource,
    Stream,
    add_counts,
    is_batch_pending,
)

_KEEP_FIRST_REVIEW = UpsertRule(
    key=("identity",), order=reviews.DUMP_ORDER, latest=False
)
_KEEP_LATEST_PAGE = UpsertRule(key=("url",), order=pages.FETCH_ORDER, latest=True)


def stream_clean_reviews(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    arrivals: FileSource | None = None,
) -> DataFrame:
    """Clean incoming dump lines and upsert into ``clean_reviews``, keeping each review's first occurrence."""
    data = Tables(spark, data_dir)
    out = Tables.for_output(spark, out_dir)
    table = out.versioned("clean_reviews")
    quarantine = out.versioned("quarantine/arriving_reviews")

    def write_batch(lines_df: DataFrame, batch_id: int) -> None:
        parsed_df = dumps.materialize_parsed_dump(
            dumps.parse_review_dump(spread(lines_df))
        )
        if is_batch_pending(quarantine, batch_id):
            quarantine.append(dumps.get_invalid_lines(parsed_df), batch=batch_id)
        if is_batch_pending(table, batch_id):
            deduped_df = reviews.deduplicate_reviews(parsed_df).withColumn(
                "identity", hash_columns(*reviews.DEDUP_KEY)
            )
            table.upsert(
                reviews.clean_review_values(deduped_df),
                _KEEP_FIRST_REVIEW,
                batch=batch_id,
            )

    stream = Stream("clean_reviews", "review_dump", data, out, arrivals)
    stream.run(stream.rows, write_batch, [table, quarantine])
    return table.read().select(*reviews.CLEAN_COLUMNS)


def stream_review_sentiment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    arrivals: FileSource | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Translate and label incoming reviews, append them to ``labelled_reviews`` and update ``yearly_sentiment``."""
    data = Tables(spark, data_dir)
    out = Tables.for_output(spark, out_dir)
    labelled_table = out.versioned("labelled_reviews")
    counts_table = out.versioned("yearly_sentiment")
    glossary = inputs.glossary(data)
    model = inputs.load_sentiment_model(data, model_path)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_pending(labelled_table, batch_id):
            labelled_table.append(
                sentiment.translate_and_label(batch_df, glossary, model), batch=batch_id
            )
        counts_df = yearly.sentiment_counts(labelled_table.read_last_write())
        add_counts(counts_table, counts_df, ["year", "sentiment_analysis"], batch_id)

    stream = Stream("review_sentiment", "reviews", data, out, arrivals)
    stream.run(stream.rows, write_batch, [labelled_table, counts_table])
    return counts_table.read()


def stream_top_games_by_year(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    arrivals: FileSource | None = None,
) -> DataFrame:
    """Maintain ``top_games_by_year``: each year's top three games by positive and by negative votes.

    The state store holds the counts for every game. Counts only increase, so only the previous top games and
    those updated in the current batch need to be re-ranked.
    """
    data = Tables(spark, data_dir)
    out = Tables.for_output(spark, out_dir)
    ranking_table = out.versioned("top_games_by_year")

    def write_batch(counts_df: DataFrame, batch_id: int) -> None:
        if ranking_table.exists():
            combined_df = counts_df.unionByName(ranking_table.read().drop("position"))
            counts_df = combined_df.groupBy("year", "recommend", "item_id").agg(
                F.max("n_reviews").alias("n_reviews")
            )
        ranking_table.replace(yearly.rank_votes(counts_df), batch=batch_id)

    stream = Stream("top_games_by_year", "reviews", data, out, arrivals)
    stream.run(
        yearly.count_votes(stream.rows), write_batch, [ranking_table], mode="update"
    )
    return ranking_table.read()


def stream_genre_playtime(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    arrivals: FileSource | None = None,
) -> DataFrame:
    """Maintain total playtime by genre and release year in ``genre_totals``. The table is the job's only state."""
    data = Tables(spark, data_dir)
    out = Tables.for_output(spark, out_dir)
    totals_table = out.versioned("genre_totals")
    games_df = data.read("games")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        playtime_df = playtime.playtime_by_genre_year(
            playtime.playtime_by_game(batch_df), games_df
        )
        add_counts(totals_table, playtime_df, ["genre", "year"], batch_id)

    stream = Stream("genre_playtime", "user_items", data, out, arrivals)
    stream.run(stream.rows, write_batch, [totals_table])
    return totals_table.read()


def stream_page_updates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    arrivals: FileSource | None = None,
    price_divisor: float = PAGE_PRICE_DIVISOR,
) -> DataFrame:
    """Upsert the latest successful fetch of each URL into ``page_attributes``, regardless of arrival order."""
    data = Tables(spark, data_dir)
    out = Tables.for_output(spark, out_dir)
    table = out.versioned("page_attributes")

    def write_batch(df: DataFrame, batch_id: int) -> None:
        if is_batch_pending(table, batch_id):
            table.upsert(
                pages.page_attributes(df, price_divisor=price_divisor),
                _KEEP_LATEST_PAGE,
                batch=batch_id,
            )

    stream = Stream("page_updates", "store_pages", data, out, arrivals)
    stream.run(stream.rows, write_batch, [table])
    return table.read().select(
        "url",
        "fetch_id",
        "title",
        "release_date",
        "developer",
        "tags",
        "genres",
        "price",
    )


def stream_answer_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    arrivals: FileSource | None = None,
) -> DataFrame:
    """Append responses to incoming genre and year requests to ``answered_requests`` and update ``hourly_traffic``."""
    data = Tables(spark, data_dir)
    out = Tables.for_output(spark, out_dir)
    answered_table = out.versioned("answered_requests")
    traffic_table = out.versioned("hourly_traffic")
    responses_df = out.write("responses", answers.responses(store_answers(data, out)))

    def write_batch(requests_df: DataFrame, batch_id: int) -> None:
        # Deduplication state is committed only when the batch is consumed, so materialize it even if already written.
        requests_df = materialize(requests_df)
        if is_batch_pending(answered_table, batch_id):
            answered_table.append(
                answers.attach_responses(requests_df, responses_df), batch=batch_id
            )
        hourly_df = answers.hourly_traffic(answered_table.read_last_write())
        add_counts(
            traffic_table,
            hourly_df,
            ["request_date", "request_hour", "endpoint"],
            batch_id,
        )

    stream = Stream("answer_requests", "api_requests", data, out, arrivals)
    stream.run(
        answers.select_distinct_requests(stream.rows, answers.ANSWER_SPECS),
        write_batch,
        [answered_table, traffic_table],
        settings=ROCKSDB_STATE_SETTINGS,
    )
    return traffic_table.read()
