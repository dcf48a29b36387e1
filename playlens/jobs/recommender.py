"""Collaborative recommender jobs: training data preparation, training, retrieval and evaluation.

Training jobs publish all model tables atomically to ``out_dir``, where ``Embeddings.load`` reads them. An existing
model is reused if its settings and input files are unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.functions.numbers import is_finite
from playlens.jobs import inputs, stored_model
from playlens.jobs.inputs import DEFAULT_TRAINING_CUTOFF, PointInTimeTables
from playlens.jobs.stored_model import ModelMetadata, materialize_positive_pairs
from playlens.models import embeddings
from playlens.models.embeddings import Embeddings
from playlens.operators.cooccurrence import top_cooccurring_items
from playlens.operators.dense_search import top_dot_products
from playlens.operators.factorization import Training
from playlens.operators.joins import lookup_join
from playlens.operators.sampling import sample_exactly
from playlens.plans import answers, collaborative, libraries
from playlens.plans.collaborative import NUM_RECOMMENDATIONS
from playlens.sources.scratch import materialize, short_lived
from playlens.sources.tables import Tables

SAMPLE_PAIRS = 40_000
SAMPLE_SEED = 42


def positive_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user-game training pairs: one per positive review of a game with metadata."""
    return inputs.read_positive_pairs(Tables(spark, data_dir))


def build_vocabulary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write contiguous indices for the recommender's users and games, and encode every review with them."""
    data = Tables(spark, data_dir)
    out = Tables.for_output(spark, out_dir)
    vocabularies = embeddings.store_vocabularies(
        materialize_positive_pairs(data), out.write
    )
    encoded = embeddings.encode(
        data.read("reviews").select("review_id", "user_id", "item_id"), vocabularies
    )
    return encoded.select("review_id", "user_index", "item_index")


def training_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = SAMPLE_PAIRS,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Return a reproducible uniform sample of the positive pairs, for experiments."""
    pairs = materialize_positive_pairs(Tables(spark, data_dir)).select(
        "review_id", "user_id", "item_id"
    )
    return sample_exactly(pairs, "review_id", size, seed)


def train_embeddings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    training: Training = Training(),
) -> DataFrame:
    """Train the recommender on all positive pairs, save it, and return all user and game embeddings."""
    model, _ = _load_or_train_model(
        Tables(spark, data_dir),
        Tables.for_output(spark, out_dir),
        training,
        allow_folded=False,
    )
    return embeddings.union_embeddings(model.users, model.items)


def fold_in_new_reviews(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    since: str | None = None,
    training: Training = Training(),
) -> DataFrame:
    """Update the embeddings of users with positive reviews loaded since the training cutoff.

    Each user is solved independently against the fixed game embeddings of the model in ``out_dir``, and the updated
    model is published. Users who like no known game get no embedding. The model records its own cutoff, and a
    conflicting ``since`` is rejected. If no model exists, one is first trained with ``training`` on the reviews
    before ``since``, which defaults to ``DEFAULT_TRAINING_CUTOFF``.
    """
    data = Tables(spark, data_dir)
    out = Tables.for_output(spark, out_dir)
    if ModelMetadata.of(out.release) is None:
        _load_or_train_model(
            PointInTimeTables(data, since or DEFAULT_TRAINING_CUTOFF), out, training
        )
    with short_lived() as keep:
        fold_in_pairs = stored_model.get_fold_in_pairs(
            data, stored_model.resolve_cutoff(data, out.release, since)
        )
        with out.publishing() as staging:
            vectors = stored_model.stage_fold_in(
                fold_in_pairs, staging, inputs.interactions_fingerprint(data)
            )
        known_games = out.read("item_vocabulary").select("item_id", "item_index")
        distinct_pairs = fold_in_pairs.groupBy("user_id", "item_id").agg(
            F.bool_and("is_later").alias("is_later")
        )
        counts = (
            lookup_join(distinct_pairs, known_games, "item_id", "left")
            .groupBy("user_id")
            .agg(
                F.bool_and("is_later").alias("is_new"),
                F.count("item_index").alias("n_known"),
                F.count_if(F.col("item_index").isNull()).alias("n_unknown"),
            )
        )
        return keep(
            counts.join(vectors.select("user_id", "features"), "user_id", "left")
        )


def retrieval_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save the recommender, and return each positive review's game with the reviewer's embedding."""
    model, _ = _load_or_train_model(
        Tables(spark, data_dir), Tables.for_output(spark, out_dir)
    )
    return model.index


def recommend_for_user(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """For each known user in the request log, recommend five games liked by that user or the most similar users."""
    data = Tables(spark, data_dir)
    return collaborative.recommend_for_requested_users(
        _read_user_requests(data),
        *_load_or_train_model(data, Tables.for_output(spark, out_dir)),
    )


def answer_user_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return one response per logged user recommendation request, with the titles in rank order."""
    recommendations = recommend_for_user(spark, data_dir, out_dir)
    return collaborative.respond_with_recommendations(
        _read_user_requests(Tables(spark, data_dir)), recommendations
    )


@short_lived()
def recommend_for_all_users(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    recall: float = 0.95,
) -> DataFrame:
    """Write five similar-user recommendations per known user, using approximate search with a target ``recall``."""
    out = Tables.for_output(spark, out_dir)
    model, _ = _load_or_train_model(Tables(spark, data_dir), out)
    return out.write(
        "recommendations",
        collaborative.approx_recommend_from_similar_users(model, recall),
    )


def topk_accuracy(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    training: Training = Training(),
) -> DataFrame:
    """Train and save the recommender, and compute its top-k accuracy on the training pairs."""
    data = Tables(spark, data_dir)
    out = Tables.for_output(spark, out_dir)
    model, _ = _load_or_train_model(data, out, training)
    return collaborative.topk_accuracy(model, model.index)


def evaluate_recommender_holdout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    training: Training = Training(),
) -> DataFrame:
    """Hold out each active user's last liked game, train on the rest, and check whether that game is recommended."""
    train_pairs, holdout_pairs = collaborative.hold_out_last(
        inputs.read_positive_pairs(Tables(spark, data_dir))
    )
    path = Tables.for_output(spark, out_dir).path("holdout_model")
    return collaborative.score_holdout(
        _train_without_index(train_pairs, path, training), train_pairs, holdout_pairs
    )


def train_playtime_recommender(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    training: Training = Training(),
) -> DataFrame:
    """Train on long playtimes instead of reviews, and recommend five games that each player does not own."""
    user_items = Tables(spark, data_dir).read("user_items")
    path = Tables.for_output(spark, out_dir).path("playtime_model")
    model = _train_without_index(
        materialize(libraries.get_engaged_pairs(user_items)), path, training
    )
    owned_pairs = materialize(libraries.get_owned_pairs(user_items))
    return collaborative.get_top_scoring_items(
        model, NUM_RECOMMENDATIONS, owned_pairs
    ).withColumnRenamed("item_id", "id")


def coplayed_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each game, return the five games that share the most engaged players with it."""
    engaged_pairs = libraries.get_engaged_pairs(
        Tables(spark, data_dir).read("user_items")
    )
    return top_cooccurring_items(
        engaged_pairs.toDF("group", "item"), NUM_RECOMMENDATIONS
    ).select(
        F.col("item").alias("id"),
        "rank",
        F.col("partner").alias("other_id"),
        "n_shared",
        (F.col("n_shared") / F.col("n_groups")).alias("share"),
    )


def dot_product_topk(
    spark: SparkSession, data_dir: str, *, dimensions: int = 64
) -> DataFrame:
    """Return the exact top five matches by dot product for each valid externally trained embedding."""
    is_valid = (F.size("embedding") == dimensions) & F.forall("embedding", is_finite)
    vectors = (
        Tables(spark, data_dir)
        .read("embeddings")
        .filter(is_valid)
        .select("vec_id", "embedding")
    )
    queries = vectors.toDF("query", "vector")
    entries = vectors.toDF("entry", "vector")
    return top_dot_products(queries, entries, NUM_RECOMMENDATIONS, decimals=9).toDF(
        "vec_id", "rank", "entry_id", "score"
    )


def _read_user_requests(data: Tables) -> DataFrame:
    return answers.select_distinct_requests(
        data.read("api_requests"), ["recommend_for_user"]
    )


@short_lived()
def _load_or_train_model(
    data: Tables,
    out: Tables,
    training: Training = Training(),
    allow_folded: bool = True,
) -> tuple[Embeddings, DataFrame]:
    """Return the saved model and its ``item_titles`` table, training first if the model is missing or stale."""
    fingerprint = inputs.interactions_fingerprint(data)
    if not stored_model.is_current(out.release, fingerprint, training, allow_folded):
        with out.publishing(f"{fingerprint} {training}") as staging:
            stored_model.stage_trained_model(data, staging, fingerprint, training)
    return Embeddings.read(out), out.read("item_titles")


@short_lived()
def _train_without_index(pairs: DataFrame, path: str, training: Training) -> Embeddings:
    model_tables = Tables(pairs.sparkSession, path)
    with model_tables.publishing() as staging:
        embeddings.train(pairs, staging, training, with_index=False)
    return Embeddings.read(model_tables)
