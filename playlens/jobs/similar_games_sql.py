"""DuckDB SQL for the content-based recommender, using brute-force all-pairs comparison."""

from playlens.jobs.answers_sql import INTERACTIONS
from playlens.jobs.common_sql import LABELS, parse_id, strip
from playlens.jobs.exploration_sql import LABEL_SHARE
from playlens.jobs.recommender_sql import POSITIVE_PAIRS


def _term_counts_sql(documents: str) -> str:
    return rf"""
    SELECT item_id, term, count(*)::INT AS tf
    FROM (SELECT item_id, unnest(regexp_extract_all(lower(items_data), '[\pL\pN_]+')) AS term FROM {documents})
    WHERE length(term) >= 2 AND term NOT IN (SELECT token FROM stop_words) GROUP BY ALL"""


def _tfidf_weights_sql(documents: str) -> str:
    return f"""
    SELECT item_id, term, tf, df, tf * idf / sqrt(sum((tf * idf) ** 2) OVER (PARTITION BY item_id)) AS weight
    FROM ({_term_counts_sql(documents)}) JOIN vocabulary USING (term)"""


def _tfidf_ctes(corpus_sql: str, fitted: str = "corpus") -> str:
    return f"""
    corpus AS MATERIALIZED ({corpus_sql}),
    vocabulary AS (
        SELECT term, count(*) AS df, ln((1 + (SELECT count(*) FROM {fitted})) / (1 + count(*))) + 1 AS idf
        FROM ({_term_counts_sql(fitted)}) GROUP BY term
    ),
    weights AS MATERIALIZED ({_tfidf_weights_sql("corpus")})"""


def _cosine_scores_sql(weights: str) -> str:
    return f"""
    SELECT a.item_id, b.item_id AS neighbor_id, sum(a.weight * b.weight) AS score
    FROM {weights} a JOIN weights b ON a.term = b.term AND a.item_id <> b.item_id GROUP BY ALL"""


def _top_neighbors_sql(weights: str) -> str:
    return f"""
    SELECT s.item_id,
        (row_number() OVER (PARTITION BY s.item_id ORDER BY round(score, 9) DESC, first_review_id))::INT AS rank,
        neighbor_id, {strip("title")} AS title, score
    FROM ({_cosine_scores_sql(weights)}) s JOIN corpus ON neighbor_id = corpus.item_id QUALIFY rank <= 5"""


def _corpus_sql(interactions_sql: str) -> str:
    return rf"""
SELECT item_id, review_id AS first_review_id,
    coalesce(array_to_string([
        upper(run[1]) || lower(run[2:])
        FOR run IN regexp_extract_all(i.title, '[\p{{Lu}}\p{{Ll}}\p{{Lt}}]+|[^\p{{Lu}}\p{{Ll}}\p{{Lt}}]+')
    ], ''), '') AS title,
    array_to_string(list_append(labels, developer), ' ') AS items_data
FROM ({interactions_sql}) i QUALIFY row_number() OVER (PARTITION BY i.title ORDER BY review_id) = 1
"""


ITEM_CORPUS = _corpus_sql(INTERACTIONS)

_TFIDF_CTES = _tfidf_ctes(ITEM_CORPUS)

_NEIGHBOR_CTES = (
    f"{_TFIDF_CTES}, neighbors AS MATERIALIZED ({_top_neighbors_sql('weights')})"
)

TFIDF_WEIGHTS = f"WITH {_TFIDF_CTES} SELECT * FROM weights"

SIMILAR_ITEMS = f"WITH {_NEIGHBOR_CTES} SELECT * FROM neighbors"

_ADDED_ITEMS = _corpus_sql("SELECT * FROM described ANTI JOIN earlier USING (title)")

UPDATED_SIMILAR_ITEMS = f"""
WITH described AS MATERIALIZED (SELECT * FROM ({INTERACTIONS})),
earlier AS (SELECT described.* FROM described JOIN reviews USING (review_id) WHERE loaded_at < '2016-10-01'),
base AS MATERIALIZED ({_corpus_sql("SELECT * FROM earlier")}),
{_tfidf_ctes(f"SELECT * FROM base UNION ALL ({_ADDED_ITEMS})", fitted="base")},
base_lists AS (
    SELECT s.item_id, neighbor_id, true AS is_old
    FROM ({_cosine_scores_sql("weights")}) s JOIN base ON neighbor_id = base.item_id WHERE s.item_id IN (SELECT item_id FROM base)
    QUALIFY row_number() OVER (PARTITION BY s.item_id ORDER BY round(score, 9) DESC, first_review_id) <= 5
)
SELECT * EXCLUDE (is_old), is_old IS NULL AS is_new
FROM ({_top_neighbors_sql("weights")}) LEFT JOIN base_lists USING (item_id, neighbor_id)
"""

SIMILAR_ITEMS_FOR_UNREVIEWED = f"""
WITH {_TFIDF_CTES},
unreviewed AS (
    SELECT id AS item_id, concat_ws(' ', array_to_string({LABELS}, ' '), developer) AS items_data
    FROM games ANTI JOIN reviews ON id = reviews.item_id
),
unreviewed_weights AS ({_tfidf_weights_sql("unreviewed")})
SELECT item_id AS id, rank, neighbor_id, score FROM ({_top_neighbors_sql("unreviewed_weights")})
"""

COSINE_PAIRS = f"""
WITH {_TFIDF_CTES}
SELECT item_id AS item_a, neighbor_id AS item_b, score FROM ({_cosine_scores_sql("weights")})
WHERE item_id < neighbor_id AND round(score, 9) >= 0.8
"""

SIMILAR_ITEM_GROUPS = f"""
WITH RECURSIVE {_TFIDF_CTES},
links AS MATERIALIZED (SELECT * FROM ({_cosine_scores_sql("weights")}) WHERE round(score, 9) >= 0.8),
reach(item_id, reached) AS (
    SELECT item_id, item_id FROM corpus
    UNION SELECT reach.item_id, neighbor_id FROM reach JOIN links ON reached = links.item_id
)
SELECT item_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY item_id
"""

SIMILAR_ITEM_EXPOSURE = f"""
WITH RECURSIVE {_NEIGHBOR_CTES},
moves AS MATERIALIZED (
    SELECT source, target, 1 / count(*) OVER (PARTITION BY source) AS chance
    FROM (
        SELECT item_id AS source, neighbor_id AS target FROM neighbors
        UNION ALL
        SELECT a.item_id, b.item_id FROM corpus a, corpus b WHERE a.item_id NOT IN (SELECT item_id FROM neighbors)
    )
),
walk(step, item_id, exposure) AS (
    SELECT 0, item_id, 1 / count(*) OVER () FROM corpus
    UNION ALL
    SELECT step + 1, target, 0.15 / (SELECT count(*) FROM corpus) + 0.85 * sum(exposure * chance)
    FROM walk JOIN (SELECT * FROM moves UNION ALL SELECT item_id, item_id, 0 FROM corpus) ON item_id = source
    WHERE step < 20 GROUP BY step, target
)
SELECT item_id, (SELECT count(*) FROM neighbors WHERE neighbor_id = walk.item_id) AS n_listed, exposure
FROM walk WHERE step = 20
"""

RECOMMENDATIONS_FROM_LIKED_ITEMS = f"""
WITH {_NEIGHBOR_CTES},
received AS (
    SELECT user_id, neighbor_id AS item_id, sum(score) AS score, count(*)::INT AS n_sources
    FROM (SELECT DISTINCT user_id, item_id FROM ({POSITIVE_PAIRS})) JOIN neighbors USING (item_id) GROUP BY 1, 2
)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id))::INT AS rank,
    item_id, score, n_sources
FROM received ANTI JOIN reviews USING (user_id, item_id) QUALIFY rank <= 5
"""

ANSWERED_ITEM_REQUESTS = f"""
WITH {_NEIGHBOR_CTES},
asked AS (
    SELECT DISTINCT request_id, {strip("argument")} AS sought FROM api_requests
    WHERE endpoint = 'recommend_similar_items'
),
resolved AS (
    SELECT request_id, (SELECT item_id FROM corpus WHERE item_id = {parse_id("sought")}) AS by_id,
        (SELECT arg_min(item_id, first_review_id) FROM corpus WHERE lower({strip("title")}) = lower(sought)) AS by_title
    FROM asked
)
SELECT request_id,
    CASE WHEN by_id IS NOT NULL THEN 'id' WHEN by_title IS NOT NULL THEN 'title' ELSE 'none' END AS matched_by,
    coalesce(by_id, by_title) AS item_id, coalesce(titles, []) AS titles
FROM resolved LEFT JOIN (SELECT item_id AS listed, list(title ORDER BY rank) AS titles FROM neighbors GROUP BY 1)
    ON listed = coalesce(by_id, by_title)
"""

_SIGNIFICANT_CORPUS = f"""
SELECT item_id, review_id AS first_review_id, title,
    array_to_string(list_append(coalesce(list_intersect(labels, allowed), []), developer), ' ') AS items_data
FROM ({INTERACTIONS}), (SELECT list(label) AS allowed FROM ({LABEL_SHARE}) WHERE significant)
QUALIFY row_number() OVER (PARTITION BY title ORDER BY review_id) = 1
"""

NEXT_LIKE_HIT_RATES = f"""
WITH listed_games AS MATERIALIZED (SELECT item_id FROM ({ITEM_CORPUS})),
likes AS MATERIALIZED (
    SELECT user_id, item_id, min(review_id) AS liked_at
    FROM ({POSITIVE_PAIRS}) JOIN listed_games USING (item_id) GROUP BY ALL
),
steps AS (
    SELECT item_id, lead(item_id) OVER (PARTITION BY user_id ORDER BY liked_at) AS neighbor_id
    FROM likes QUALIFY neighbor_id IS NOT NULL
),
lists AS MATERIALIZED (
    SELECT 'all_labels' AS kind, item_id, neighbor_id FROM ({SIMILAR_ITEMS})
    UNION ALL
    SELECT 'significant_labels', item_id, neighbor_id
    FROM (WITH {_tfidf_ctes(_SIGNIFICANT_CORPUS)} {_top_neighbors_sql("weights")})
    UNION ALL
    SELECT 'popular', item_id, liked
    FROM listed_games JOIN (SELECT item_id AS liked, count(*) AS n FROM likes GROUP BY 1) ON item_id <> liked
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY n DESC, liked) <= 5
)
SELECT method, n_steps, n_hits, n_hits / nullif(n_steps, 0) AS hit_rate, n_listed
FROM (
    SELECT method, (SELECT count(*) FROM steps) AS n_steps,
        (SELECT count(*) FROM steps JOIN lists USING (item_id, neighbor_id) WHERE kind = method) AS n_hits,
        (SELECT count(DISTINCT neighbor_id) FROM lists WHERE kind = method) AS n_listed
    FROM (VALUES ('all_labels'), ('significant_labels'), ('popular')) methods(method)
)
"""
