"""Serve the seven query endpoints from precomputed tables and trained models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.functions.arrays import null_to_empty_array
from playlens.models.embeddings import Embeddings
from playlens.plans import answers, collaborative, neighbors
from playlens.sources.tables import Tables

QUESTIONS = (*answers.ANSWER_SPECS, "recommend_for_user", "recommend_similar_items")

RELEASED_TABLES = (
    *answers.ANSWER_SPECS,
    *("item_corpus", "similar_items"),
    *("user_vectors", "item_vectors", "retrieval_index", "item_titles"),
)


def ask(
    spark: SparkSession, tables_dir: str, question: str, argument: str | int
) -> DataFrame:
    """Return a single-row response to a question about a genre, year, user, or game (by ID or title)."""
    request_df = spark.createDataFrame(
        [(1, str(argument))], "request_id bigint, argument string"
    )
    return answer_batch(tables_dir, question, request_df).drop("request_id")


def answer_batch(tables_dir: str, question: str, requests_df: DataFrame) -> DataFrame:
    """Return one response per ``(request_id, argument)`` row.

    Depending on the question, ``tables_dir`` is the output directory of ``build_answer_tables``,
    ``train_embeddings`` or ``recommend_similar_items``. All three jobs can share one directory.
    """
    return _dispatch_requests(
        Tables(requests_df.sparkSession, tables_dir), question, requests_df
    )


def answer_log(
    release_dir: str, log_df: DataFrame, release_number: int | None = None
) -> DataFrame:
    """Return ``(request_id, endpoint, found, subject, entries, user_titles)`` for each distinct request in a log.

    The log may mix endpoints. All responses come from a single release in ``release_dir``, the latest by default.
    Similar games are returned as ranked entries, and requests to unknown endpoints are marked as not found.
    """
    tables = Tables(log_df.sparkSession, release_dir, release_number)
    tables.release.require(*RELEASED_TABLES)
    log_df = log_df.select("request_id", "endpoint", "argument")

    def answer_endpoint(question: str) -> DataFrame:
        return _dispatch_requests(
            tables, question, answers.select_distinct_requests(log_df, [question])
        ).withColumn("endpoint", F.lit(question))

    def build_entry(title: Column, index: Column) -> Column:
        return F.struct(
            (index + 1).alias("entry"),
            title.alias("name"),
            F.lit(None).cast("bigint").alias("amount"),
        )

    item_responses_df = answer_endpoint("recommend_similar_items").withColumns(
        {
            "found": F.col("item_id").isNotNull(),
            "subject": F.col("item_id").cast("string"),
            "entries": F.transform("titles", build_entry),
        }
    )
    user_responses_df = answer_endpoint("recommend_for_user").withColumnsRenamed(
        {"user_id": "subject", "titles": "user_titles"}
    )
    other_requests_df = log_df.filter(
        ~F.coalesce("endpoint", F.lit("")).isin(
            "recommend_similar_items", "recommend_for_user"
        )
    )
    precomputed_df = answers.responses(
        answers.union_answers(
            {name: tables.read(name) for name in answers.ANSWER_SPECS}
        )
    )
    responses_df = answers.attach_responses(
        other_requests_df.dropDuplicates(["request_id"]), precomputed_df
    )
    for recommendations_df in (item_responses_df, user_responses_df):
        responses_df = responses_df.unionByName(
            recommendations_df, allowMissingColumns=True
        )
    array_columns = [
        null_to_empty_array(F.col(name)).alias(name)
        for name in ("entries", "user_titles")
    ]
    return responses_df.select(
        "request_id", "endpoint", "found", "subject", *array_columns
    )


def _dispatch_requests(
    tables: Tables, question: str, requests_df: DataFrame
) -> DataFrame:
    if question in answers.ANSWER_SPECS:
        precomputed_df = answers.responses(
            answers.union_answers({question: tables.read(question)})
        )
        return answers.attach_responses(
            requests_df.withColumn("endpoint", F.lit(question)), precomputed_df
        )
    if question == "recommend_for_user":
        recommendations_df = collaborative.recommend_for_requested_users(
            requests_df, Embeddings.read(tables), tables.read("item_titles")
        )
        return collaborative.respond_with_recommendations(
            requests_df, recommendations_df
        )
    if question == "recommend_similar_items":
        return neighbors.respond_with_similar_items(
            requests_df, tables.read("item_corpus"), tables.read("similar_items")
        )
    raise ValueError(
        f"Unknown question '{question}': expected one of {', '.join(QUESTIONS)}"
    )
