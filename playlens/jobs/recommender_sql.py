"""DuckDB SQL for the parts of the collaborative recommender that need no model training."""

from playlens.jobs.answers_sql import INTERACTIONS

POSITIVE_PAIRS = f"""
SELECT review_id, user_id, item_id, title, concat(title, ', ', array_to_string(labels, ', ')) AS candidate
FROM ({INTERACTIONS}) WHERE sentiment_analysis = 2 AND user_id IS NOT NULL
"""

ENCODED_REVIEWS = f"""
WITH pairs AS ({POSITIVE_PAIRS})
SELECT review_id, coalesce(user_index, 0) AS user_index, coalesce(item_index, 0) AS item_index
FROM reviews
LEFT JOIN (SELECT DISTINCT user_id, dense_rank() OVER (ORDER BY user_id) AS user_index FROM pairs) USING (user_id)
LEFT JOIN (SELECT DISTINCT item_id, dense_rank() OVER (ORDER BY item_id) AS item_index FROM pairs) USING (item_id)
"""

COPLAYED_GAMES = """
WITH engaged AS (
    SELECT user_id, id, count(*) OVER (PARTITION BY id) AS n_players FROM user_items
    WHERE playtime_forever > 50 AND user_id IS NOT NULL AND id IS NOT NULL GROUP BY user_id, id
), shared AS (
    SELECT a.id, b.id AS other_id, a.n_players, count(*) AS n_shared
    FROM engaged a JOIN engaged b ON a.user_id = b.user_id AND a.id <> b.id GROUP BY ALL
)
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY n_shared DESC, other_id))::INT AS rank, other_id, n_shared,
    n_shared / n_players AS share
FROM shared QUALIFY rank <= 5
"""

TOP_DOT_PRODUCTS = """
WITH sound AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), scored AS (
    SELECT a.vec_id, b.vec_id AS entry_id, list_dot_product(a.vector, b.vector) AS score FROM sound a, sound b
)
SELECT vec_id, (row_number() OVER (PARTITION BY vec_id ORDER BY round(score, 9) DESC, entry_id))::INT AS rank,
    entry_id, score
FROM scored QUALIFY rank <= 5
"""
