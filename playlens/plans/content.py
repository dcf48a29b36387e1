"""Content-based game similarity: neighbor search and near-duplicate detection using TF-IDF over labels and developer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.functions.arrays import l2_norm, merge_labels
from playlens.functions.text import hash_columns, index_terms, strip, title_case
from playlens.operators.components import connected_components
from playlens.operators.joins import lookup_join
from playlens.operators.ranking import keep_first, top_n_per_group
from playlens.operators.sizing import spread
from playlens.operators.sparse_search import (
    DECIMALS,
    approximate_most_similar,
    find_similar_pairs,
    challengers,
    most_similar,
)
from playlens.operators.tiles import SearchLimits
from playlens.plans.words import remove_stop_words
from playlens.sources.scratch import materialize

NUM_NEIGHBORS = 5

# Minimum similarity score for two descriptions to count as near-duplicates.
NEAR_DUPLICATE_THRESHOLD = 0.8


def item_corpus(interactions: DataFrame) -> DataFrame:
    """Build one document per title from its first review. ``first_review_id`` defines the corpus order."""
    return build_corpus_with_listed_titles(interactions).drop("listed_title")


def build_corpus_with_listed_titles(interactions: DataFrame) -> DataFrame:
    """Build ``item_corpus`` plus ``listed_title``, the title in its original case, used to detect new titles."""
    descriptions = interactions.select(
        "title", "review_id", "item_id", "labels", "developer"
    )
    return keep_first(descriptions, ["title"], ["review_id"]).select(
        "item_id",
        F.col("review_id").alias("first_review_id"),
        title_case(F.col("title")).alias("title"),
        F.concat_ws(" ", "labels", "developer").alias("items_data"),
        F.col("title").alias("listed_title"),
    )


def find_new_documents(interactions: DataFrame, corpus: DataFrame) -> DataFrame:
    """Return the documents missing from a stored ``build_corpus_with_listed_titles`` result.

    A game already stored under an earlier title does not count as new.
    """
    new_docs = (
        build_corpus_with_listed_titles(interactions)
        .join(corpus, "listed_title", "left_anti")
        .join(corpus, "item_id", "left_anti")
    )
    return new_docs.select(corpus.columns)


def filter_to_allowed_labels(
    interactions: DataFrame, allowlist: DataFrame
) -> DataFrame:
    """Return each game's first interaction, keeping only labels found in the ``label`` column of ``allowlist``."""
    games = keep_first(interactions, ["item_id"], ["review_id"])
    item_labels = lookup_join(
        games.select("item_id", F.explode("labels").alias("label")),
        allowlist.select("label"),
        "label",
    )
    label_arrays = item_labels.groupBy("item_id").agg(
        F.sort_array(F.collect_list("label")).alias("labels")
    )
    return games.drop("labels").join(label_arrays, "item_id", "left")


def build_unreviewed_documents(games: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return ``(item_id, items_data)`` for catalog games that have no reviews."""
    document = F.concat_ws(
        " ", merge_labels(F.col("genres"), F.col("tags")), "developer"
    )
    documents = games.select(F.col("id").alias("item_id"), document.alias("items_data"))
    return documents.join(reviews.select("item_id").distinct(), "item_id", "left_anti")


def term_weights(
    corpus: DataFrame, stop_words: DataFrame, documents: DataFrame | None = None
) -> DataFrame:
    """Return ``(item_id, vector)``, with each L2-normalized TF-IDF vector as a sorted array of ``(df, term, weight, tf)``.

    If ``documents`` is given, vectorize those instead using the corpus statistics, dropping out-of-vocabulary terms.
    """
    counts = _count_terms(corpus, stop_words)
    return _compute_tfidf_vectors(
        counts if documents is None else _count_terms(documents, stop_words),
        _compute_term_statistics(corpus, counts),
    )


def term_statistics(corpus: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return ``(term, df, idf)``, the statistics needed to vectorize new documents consistently with the corpus."""
    return _compute_term_statistics(corpus, _count_terms(corpus, stop_words))


def build_search_vectors(documents: DataFrame, statistics: DataFrame) -> DataFrame:
    """Build ``(item_id, vector, first_review_id)`` from stored statistics, dropping documents with no known terms."""
    return _with_first_review_id(
        _compute_tfidf_vectors(_count_terms(documents), statistics), documents
    )


def _compute_term_statistics(corpus: DataFrame, counts: DataFrame) -> DataFrame:
    idf = F.log((1 + corpus.agg(F.count("*")).scalar()) / (1 + F.col("df"))) + 1
    return counts.groupBy("term").agg(F.count("*").alias("df")).withColumn("idf", idf)


def _compute_tfidf_vectors(counts: DataFrame, statistics: DataFrame) -> DataFrame:
    counts_with_idf = lookup_join(counts, statistics, "term")
    element = F.struct("df", "term", (F.col("tf") * F.col("idf")).alias("weight"), "tf")
    raw_vectors = counts_with_idf.groupBy("item_id").agg(
        F.sort_array(F.collect_list(element)).alias("raw")
    )
    # Compute the norm outside the lambda to avoid recomputing it for every term.
    with_norms = raw_vectors.withColumn(
        "length", F.array_repeat(l2_norm(F.col("raw.weight")), F.size("raw"))
    )
    normalized = F.zip_with(
        "raw",
        "length",
        lambda term, norm: term.withField("weight", term["weight"] / norm),
    )
    return with_norms.select("item_id", normalized.alias("vector"))


class ContentIndex:
    """TF-IDF similarity index over a stored corpus. Accepts precomputed vectors from ``build_search_vectors``."""

    def __init__(
        self,
        corpus: DataFrame,
        stop_words: DataFrame,
        limits: SearchLimits = SearchLimits(),
        vectors: DataFrame | None = None,
    ):
        self.corpus = corpus
        self.stop_words = stop_words
        self.limits = limits
        if vectors is None:
            vectors = materialize(
                _with_first_review_id(term_weights(corpus, stop_words), corpus)
            )
        self.vectors = vectors
        self._entries = _entries(vectors)

    def neighbors(self, k: int = NUM_NEIGHBORS) -> DataFrame:
        """Return each item's ``k`` nearest neighbors, excluding itself. Ties are broken by corpus order."""
        return self._others(
            most_similar(
                _to_queries(self.vectors), self._entries, k + 1, limits=self.limits
            ),
            k,
        )

    def updated_neighbors(
        self, earlier: DataFrame, new_vectors: DataFrame, k: int = NUM_NEIGHBORS
    ) -> DataFrame:
        """Incrementally update ``earlier``, the ``neighbors`` result from before the stored ``new_vectors`` were indexed.

        Only pairs involving a new item are scored. For each existing item, the candidates are new items that score at
        least as high as its k-th neighbor. Lists with no candidates are not re-ranked. New rows have ``is_new`` set.
        """
        new_item_hits = self._others(
            most_similar(
                _to_queries(new_vectors), self._entries, k + 1, limits=self.limits
            ),
            k,
        )
        kth_scores = earlier.filter(F.col("rank") == k).select("item_id", "score")
        old_vectors = self.vectors.join(new_vectors, "item_id", "left_anti").join(
            kth_scores, "item_id", "left"
        )
        hits = challengers(
            old_vectors.withColumnRenamed("item_id", "query"),
            _entries(new_vectors),
            k,
            limits=self.limits,
        )
        hits = materialize(
            self._named(hits).union(new_item_hits).withColumn("is_new", F.lit(True))
        )

        affected_ids = materialize(hits.select("item_id").distinct())
        candidates = lookup_join(
            earlier, affected_ids, "item_id", "left_semi"
        ).unionByName(hits)
        corpus_order = self.corpus.select(
            F.col("item_id").alias("neighbor_id"), "first_review_id"
        )
        sort_keys = [F.round("score", DECIMALS).desc(), "first_review_id"]
        reranked = top_n_per_group(
            lookup_join(candidates, corpus_order, "neighbor_id"),
            ["item_id"],
            sort_keys,
            k,
        )
        return lookup_join(earlier, affected_ids, "item_id", "left_anti").unionByName(
            reranked.drop("first_review_id")
        )

    def approximate_neighbors(self, recall: float, k: int = NUM_NEIGHBORS) -> DataFrame:
        """Approximate ``neighbors`` at roughly the given ``recall``, replacing misses with slightly less similar items."""
        # Every item matches itself, so adjust the target to keep self-matches from counting towards recall.
        adjusted_recall = (recall * k + 1) / (k + 1)
        hits = approximate_most_similar(
            _to_queries(self.vectors),
            self._entries,
            k + 1,
            adjusted_recall,
            limits=self.limits,
        )
        return self._others(hits, k)

    def neighbors_of(self, documents: DataFrame, k: int = NUM_NEIGHBORS) -> DataFrame:
        """Return the ``k`` most similar corpus items for each out-of-corpus document."""
        vectors = materialize(
            _compact_vectors(term_weights(self.corpus, self.stop_words, documents))
        )
        return self._named(
            most_similar(_to_queries(vectors), self._entries, k, limits=self.limits)
        )

    def pairs(self, threshold: float = NEAR_DUPLICATE_THRESHOLD) -> DataFrame:
        """Return the distinct item pairs with a similarity score of at least ``threshold``."""
        matches = self._matches(self.vectors, threshold)
        pairs = matches.groupBy(
            F.col("entry").alias("item_a"), F.col("query").alias("item_b")
        )
        return pairs.agg(F.max("score").alias("score"))

    def groups(self, threshold: float = NEAR_DUPLICATE_THRESHOLD) -> DataFrame:
        """Group items into connected components of similar pairs, each identified by its smallest item id.

        Items with identical descriptions are linked only to the first occurrence, not pairwise.
        """
        unique_vectors = keep_first(
            self.vectors.withColumn("content", hash_columns("vector")),
            ["content"],
            ["item_id"],
        )
        roots = connected_components(
            self._matches(materialize(unique_vectors), threshold).select(
                "query", "entry"
            )
        )
        members = self.corpus.join(roots, F.col("item_id") == F.col("node"), "left")
        members = members.select(
            "item_id", F.coalesce("root", "item_id").alias("group_id")
        )
        group_sizes = roots.groupBy(F.col("root").alias("group_id")).agg(
            (F.count("*") + 1).alias("group_size")
        )
        members_with_size = lookup_join(
            members, group_sizes, "group_id", "left"
        ).fillna({"group_size": 1})
        return members_with_size.select("item_id", "group_id", "group_size")

    def _others(self, hits: DataFrame, k: int) -> DataFrame:
        non_self_hits = self._named(hits).filter(
            F.col("item_id") != F.col("neighbor_id")
        )
        return top_n_per_group(non_self_hits, ["item_id"], ["rank"], k)

    def _named(self, hits: DataFrame) -> DataFrame:
        title_lookup = self.corpus.select(
            "first_review_id", "item_id", strip(F.col("title"))
        )
        hits_with_titles = lookup_join(
            hits, title_lookup.toDF("entry", "neighbor_id", "title"), "entry"
        )
        return hits_with_titles.select(
            F.col("query").alias("item_id"), "rank", "neighbor_id", "title", "score"
        )

    def _matches(self, entries: DataFrame, threshold: float) -> DataFrame:
        entries = entries.select(F.col("item_id").alias("entry"), "vector")
        return find_similar_pairs(
            _to_queries(self.vectors), entries, threshold, limits=self.limits
        )


def _to_queries(vectors: DataFrame) -> DataFrame:
    return vectors.select(F.col("item_id").alias("query"), "vector")


def _entries(vectors: DataFrame) -> DataFrame:
    return vectors.select(F.col("first_review_id").alias("entry"), "vector")


def _with_first_review_id(vectors: DataFrame, documents: DataFrame) -> DataFrame:
    return _compact_vectors(vectors).join(
        documents.select("item_id", "first_review_id"), "item_id"
    )


def _compact_vectors(vectors: DataFrame) -> DataFrame:
    """Keep only the vector fields needed for search, replacing each term with its 64-bit hash."""

    def compact_element(element: Column) -> Column:
        term_hash = F.xxhash64(element["term"]).alias("term")
        return F.struct(
            element["df"].alias("df"), term_hash, element["weight"].alias("weight")
        )

    return vectors.withColumn("vector", F.transform("vector", compact_element))


def _count_terms(
    documents: DataFrame, stop_words: DataFrame | None = None
) -> DataFrame:
    documents = spread(documents.select("item_id", "items_data"), "item_id")
    terms = documents.select(
        "item_id", F.explode(index_terms(F.col("items_data"))).alias("term")
    )
    filtered_terms = (
        terms if stop_words is None else remove_stop_words(terms, "term", stop_words)
    )
    return filtered_terms.groupBy("item_id", "term").agg(
        F.count("*").cast("int").alias("tf")
    )
