"""Jobs for the content-based recommender, which finds games with similar labels and developers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.concurrency import map_concurrently
from playlens.jobs import inputs
from playlens.jobs.inputs import DEFAULT_TRAINING_CUTOFF, PointInTimeTables
from playlens.operators.joins import union_all
from playlens.operators.tiles import SearchLimits
from playlens.plans import answers, content, exploration, neighbors
from playlens.plans.content import NEAR_DUPLICATE_THRESHOLD, ContentIndex
from playlens.sources.releases import DraftRelease
from playlens.sources.scratch import materialize, short_lived
from playlens.sources.tables import Tables

# Recommender tables included in a release, so that games can be added without refitting.
RELEASED_TABLES = ("item_corpus", "term_statistics", "term_weights", "similar_items")


def item_corpus(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one text document per reviewed title, built from its labels and developer."""
    corpus = content.item_corpus(
        inputs.read_first_interactions(Tables(spark, data_dir))
    )
    return Tables.for_output(spark, out_dir).write("item_corpus", corpus)


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the L2-normalized TF-IDF weights of the terms in each game's document."""
    data = Tables(spark, data_dir)
    vectors = content.term_weights(_build_corpus(data), inputs.stop_words(data))
    return vectors.select("item_id", F.inline_outer("vector")).select(
        "item_id", "term", "tf", "df", "weight"
    )


def recommend_similar_items(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    limits: SearchLimits = SearchLimits(),
) -> DataFrame:
    """Write the five most similar reviewed games for each reviewed game, using exact search."""
    return _store(Tables(spark, data_dir), out_dir, limits)[1]


@short_lived()
def update_similar_items(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: str = DEFAULT_TRAINING_CUTOFF,
    limits: SearchLimits = SearchLimits(),
) -> DataFrame:
    """Incrementally add newly reviewed games to the stored recommender and update the affected neighbor lists.

    Term weights are not refitted, and pairs of existing games are not rescored. If ``out_dir`` has no published
    recommender, one is first fitted on the reviews that arrived before ``cutoff``. ``is_new`` flags the rows that
    the recommender did not have before. An interrupted update leaves the stored recommender intact.
    """
    data = Tables(spark, data_dir)
    out = Tables.for_output(spark, out_dir)
    if not out.release.versions.keys() >= set(RELEASED_TABLES):
        with out.publishing() as draft:
            stage_fitted_model(PointInTimeTables(data, cutoff), draft, limits)
    if not out.release.is_built_from(
        fingerprint := inputs.interactions_fingerprint(data), "similar_items"
    ):
        with out.publishing(fingerprint) as draft:
            stage_new_items(data, draft, limits)
    return out.read("similar_items")


def approx_similar_items(
    spark: SparkSession, data_dir: str, *, recall: float = 0.95
) -> DataFrame:
    """Return five approximate nearest neighbors per reviewed game, for catalogs too large for exact search."""
    with short_lived() as retain:
        return retain(
            _index(Tables(spark, data_dir)).approximate_neighbors(recall).drop("title")
        )


def similar_items_for_unreviewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar reviewed games for each unreviewed game, without refitting the weights."""
    data = Tables(spark, data_dir)
    matches = _index(data).neighbors_of(
        content.build_unreviewed_documents(data.read("games"), data.read("reviews"))
    )
    return matches.select(F.col("item_id").alias("id"), "rank", "neighbor_id", "score")


@short_lived()
def cosine_pairs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    threshold: float = NEAR_DUPLICATE_THRESHOLD,
    limits: SearchLimits = SearchLimits(),
) -> DataFrame:
    """Write all pairs of reviewed games with near-duplicate descriptions, such as sequels and add-ons."""
    pairs = _index(Tables(spark, data_dir), limits).pairs(threshold)
    return Tables.for_output(spark, out_dir).write("cosine_pairs", pairs)


def similar_item_groups(
    spark: SparkSession, data_dir: str, *, threshold: float = NEAR_DUPLICATE_THRESHOLD
) -> DataFrame:
    """Group reviewed games into connected components, where edges link near-duplicate descriptions."""
    return _index(Tables(spark, data_dir)).groups(threshold)


def similar_item_exposure(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each game's exposure as PageRank over similar-game links, and identify games that are never shown."""
    return neighbors.exposure(*_store(Tables(spark, data_dir), out_dir))


def recommend_from_liked_items(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recommend to each user five games they have not reviewed, based on similarity to the games they liked."""
    data = Tables(spark, data_dir)
    _, similar_items = _store(data, out_dir)
    return neighbors.recommend_from_liked_items(
        inputs.read_positive_pairs(data), data.read("reviews"), similar_items
    )


def answer_item_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the similar games and answer every logged request for them, matching by game ID or title."""
    data = Tables(spark, data_dir)
    requests = answers.select_distinct_requests(
        data.read("api_requests"), ["recommend_similar_items"]
    )
    return neighbors.respond_with_similar_items(requests, *_store(data, out_dir))


def evaluate_similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hit rate: how often a liked game's recommendations include the next game the user likes.

    Compares three methods: similarity on all labels, similarity on significant labels only, and a popularity baseline.
    """
    data = Tables(spark, data_dir)
    with short_lived() as retain:
        interactions = materialize(inputs.read_first_interactions(data))
        significant_labels = exploration.label_share(data.read("games")).filter(
            "significant"
        )
        corpora = {
            "all_labels": materialize(content.item_corpus(interactions)),
            "significant_labels": materialize(
                content.item_corpus(
                    content.filter_to_allowed_labels(interactions, significant_labels)
                )
            ),
        }

        def find_neighbors(corpus: DataFrame) -> DataFrame:
            return materialize(
                ContentIndex(corpus, inputs.stop_words(data)).neighbors()
            )

        likes = materialize(
            neighbors.get_likes(inputs.read_positive_pairs(data), corpora["all_labels"])
        )
        recommendations = dict(
            zip(corpora, map_concurrently(spark, find_neighbors, corpora.values()))
        )
        recommendations["popular"] = neighbors.build_popularity_baseline(
            likes, corpora["all_labels"]
        )
        transitions = materialize(neighbors.count_like_transitions(likes))
        hit_rates = {
            method: neighbors.hit_rate(transitions, df)
            for method, df in recommendations.items()
        }
        return retain(
            union_all(
                df.select(F.lit(method).alias("method"), "*")
                for method, df in hit_rates.items()
            )
        )


def stage_fitted_model(
    data: Tables, draft: DraftRelease, limits: SearchLimits = SearchLimits()
) -> None:
    """Fit the recommender on all reviewed games and stage its tables in a draft release."""
    stop_words = inputs.stop_words(data)
    corpus = draft.replace(
        "item_corpus",
        lambda: content.build_corpus_with_listed_titles(
            inputs.read_first_interactions(data)
        ),
    )
    statistics = draft.replace(
        "term_statistics", lambda: content.term_statistics(corpus, stop_words)
    )
    vectors = draft.replace(
        "term_weights", lambda: content.build_search_vectors(corpus, statistics)
    )
    index = ContentIndex(corpus, stop_words, limits, vectors)
    draft.replace(
        "similar_items", lambda: index.neighbors().withColumn("is_new", F.lit(False))
    )


def stage_new_items(
    data: Tables, draft: DraftRelease, limits: SearchLimits = SearchLimits()
) -> None:
    """Add the reviewed games missing from the draft's recommender. Document and weight writes are append-only."""
    new_docs = materialize(
        content.find_new_documents(
            inputs.read_first_interactions(data), draft.read("item_corpus")
        )
    )
    new_vectors = materialize(
        content.build_search_vectors(new_docs, draft.read("term_statistics"))
    )
    corpus = draft.append("item_corpus", lambda: new_docs)
    vectors = draft.append("term_weights", lambda: new_vectors)
    index = ContentIndex(corpus, inputs.stop_words(data), limits, vectors)
    old_neighbors = draft.read("similar_items")
    draft.replace(
        "similar_items", lambda: index.updated_neighbors(old_neighbors, new_vectors)
    )


def _build_corpus(data: Tables) -> DataFrame:
    return materialize(content.item_corpus(inputs.read_first_interactions(data)))


def _index(data: Tables, limits: SearchLimits = SearchLimits()) -> ContentIndex:
    return ContentIndex(_build_corpus(data), inputs.stop_words(data), limits)


@short_lived()
def _store(
    data: Tables, out_dir: str | None, limits: SearchLimits = SearchLimits()
) -> tuple[DataFrame, DataFrame]:
    """Write the ``item_corpus`` and ``similar_items`` tables, and return both read back from storage."""
    out = Tables.for_output(data.spark, out_dir)
    corpus = out.write(
        "item_corpus", content.item_corpus(inputs.read_first_interactions(data))
    )
    return corpus, out.write(
        "similar_items",
        ContentIndex(corpus, inputs.stop_words(data), limits).neighbors(),
    )
