"""Cold-start recommendations for games with no likes, from a collaborative model with label features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.functions.arrays import merge_labels
from playlens.jobs import inputs
from playlens.models import label_embeddings
from playlens.models.embeddings import Embeddings, union_embeddings
from playlens.models.label_embeddings import LabelEmbeddings
from playlens.operators.factorization import Training
from playlens.plans import collaborative
from playlens.plans.collaborative import NUM_RECOMMENDATIONS
from playlens.sources.scratch import materialize, short_lived
from playlens.sources.tables import Tables

# Subdirectory of ``out_dir`` that keeps this model separate from the one trained on likes only.
MODEL_FOLDER = "label_model"

HOLD_OUT_EVERY = 7


def train_label_recommender(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    hold_out_every: int | None = HOLD_OUT_EVERY,
    training: Training = Training(),
) -> DataFrame:
    """Train on likes and labels, save the model, and return the embeddings of all users and known games.

    Likes of games whose id is a multiple of ``hold_out_every`` are held out to evaluate embeddings derived from
    labels alone. Pass None to train on all likes.
    """
    model = _load_or_train_model(
        Tables(spark, data_dir),
        Tables.for_output(spark, out_dir),
        hold_out_every,
        training,
    )
    return union_embeddings(model.users, model.items)


@short_lived()
def recommend_new_games(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    training: Training = Training(),
) -> DataFrame:
    """Write each user's top five cold-start games, excluding games they have already reviewed."""
    data = Tables(spark, data_dir)
    out = Tables.for_output(spark, out_dir)
    model = _load_or_train_model(data, out, None, training)
    cold_start_model = Embeddings(
        model.users, model.items.filter(F.col("n_pairs") == 0), index=None
    )
    reviewed_pairs = materialize(
        data.read("reviews").select("user_id", "item_id").dropna().distinct()
    )
    return out.write(
        "new_game_recommendations",
        collaborative.get_top_scoring_items(
            cold_start_model, NUM_RECOMMENDATIONS, reviewed_pairs
        ),
    )


@short_lived()
def _load_or_train_model(
    data: Tables, out: Tables, hold_out_every: int | None, training: Training
) -> LabelEmbeddings:
    model_tables = Tables(data.spark, out.path(MODEL_FOLDER))
    fingerprint = (
        f"{inputs.interactions_fingerprint(data, 'games')} {hold_out_every} {training}"
    )
    if not model_tables.release.is_built_from(fingerprint, "item_vectors"):
        likes = materialize(
            inputs.read_liked_interactions(data).select("user_id", "item_id", "labels")
        )
        train_likes = (
            likes.filter(F.col("item_id") % hold_out_every != 0)
            if hold_out_every
            else likes
        )
        pairs = materialize(train_likes.drop("labels").distinct())
        with model_tables.publishing(fingerprint) as staging:
            label_embeddings.train(
                pairs,
                materialize(_get_game_labels(data.read("games"), likes)),
                staging,
                training,
            )
    return LabelEmbeddings.load(data.spark, model_tables.root)


def _get_game_labels(games: DataFrame, likes: DataFrame) -> DataFrame:
    """Return ``(item_id, labels)`` for catalog games and for liked games described only by their store page."""
    catalog_labels = games.select(
        "id", merge_labels(F.col("genres"), F.col("tags"))
    ).toDF("item_id", "labels")
    orphan_labels = (
        likes.select("item_id", "labels")
        .dropDuplicates(["item_id"])
        .join(catalog_labels, "item_id", "left_anti")
    )
    return catalog_labels.union(orphan_labels)
