"""DuckDB SQL for glossary-based language detection and translation, and lexicon-based sentiment analysis."""

from playlens.jobs.common_sql import tokens


def _chunks_sql(texts_query: str) -> str:
    return f"""
    SELECT review_id, (start // 510)::INT AS chunk, words[start + 1:start + 510] AS words
    FROM (
        SELECT *, unnest(range(0, len(words), 510)) AS start
        FROM (SELECT review_id, {tokens("review")} AS words FROM ({texts_query}))
    )"""


def _pooled_scores_sql(scores_query: str) -> str:
    return f"""
    SELECT *, CASE WHEN neg IS NULL THEN 1 ELSE
        list_position([round(neg, 9), round(neu, 9), round(pos, 9)], round(greatest(neg, neu, pos), 9)) - 1
    END::INT AS sentiment_analysis
    FROM (
        SELECT review_id, count(*)::INT AS n_chunks, (count(*) FILTER (failed))::INT AS n_failed,
            avg(neg) FILTER (NOT failed) AS neg, avg(CASE WHEN failed THEN 0.6 ELSE neu END) AS neu,
            avg(pos) FILTER (NOT failed) AS pos
        FROM (SELECT *, coalesce(isnan(neg + neu + pos), true) AS failed FROM ({scores_query})) GROUP BY review_id
    )"""


def _classification_sql(texts_query: str) -> str:
    scores_query = f"""
    SELECT review_id, chunk, neg / total AS neg, neu / total AS neu, pos / total AS pos
    FROM (
        SELECT review_id, chunk, sum(neg) AS neg, sum(neu) AS neu, sum(pos) AS pos,
            CASE WHEN sum(neg + neu + pos) > 0 THEN sum(neg + neu + pos) END AS total
        FROM (SELECT *, unnest(words) AS token FROM ({_chunks_sql("SELECT * FROM texts WHERE review <> '1'")}))
        LEFT JOIN sentiment_lexicon USING (token) GROUP BY review_id, chunk
    )"""
    return f"""
    WITH texts AS ({texts_query})
    SELECT review_id, neg, neu, pos, coalesce(sentiment_analysis, 1) AS sentiment_analysis
    FROM texts LEFT JOIN ({_pooled_scores_sql(scores_query)}) USING (review_id)"""


LANGUAGES = f"""
WITH tokenized AS (
    SELECT review_id, {tokens("review")} AS words FROM reviews
), best AS (
    SELECT review_id, lang, count(*) AS hits
    FROM (SELECT review_id, unnest(words) AS token FROM tokenized) JOIN glossary USING (token)
    GROUP BY review_id, lang QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY hits DESC, lang) = 1
)
SELECT review_id, lang, coalesce(hits, 0)::INT AS hits, len(words)::INT AS n_tokens
FROM tokenized LEFT JOIN best USING (review_id)
"""

TRANSLATIONS = rf"""
WITH detected AS (
    SELECT review_id, lang, review FROM reviews JOIN ({LANGUAGES}) USING (review_id)
), pieces AS (
    SELECT review_id, lang, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
    FROM (SELECT *, regexp_extract_all(review, '[\pL\pN_'']+|[^\pL\pN_'']+') AS pieces FROM detected WHERE lang <> 'en')
), rewritten AS (
    SELECT review_id, string_agg(coalesce(english, piece), '' ORDER BY place) AS text, count(english) AS n_replaced
    FROM pieces p LEFT JOIN glossary g ON p.lang = g.lang AND lower(piece) = token GROUP BY review_id
)
SELECT review_id, lang, coalesce(text, review) AS text, coalesce(n_replaced, 0)::INT AS n_replaced
FROM detected LEFT JOIN rewritten USING (review_id)
"""

REVIEW_CHUNKS = f"""
SELECT review_id, chunk, len(words)::INT AS n_tokens, array_to_string(words, ' ') AS text
FROM ({_chunks_sql("SELECT * FROM reviews")})
"""

LEXICON_SCORES = _classification_sql("SELECT review_id, review FROM reviews")

POOLED_CHUNK_SCORES = _pooled_scores_sql("SELECT DISTINCT * FROM chunk_scores")

LABELLED_REVIEWS = f"""
SELECT review_id, user_id, posted, item_id, recommend, labels.sentiment_analysis
FROM reviews JOIN ({_classification_sql(f"SELECT review_id, text AS review FROM ({TRANSLATIONS})")}) labels USING (review_id)
"""

TRANSLATION_GAIN = f"""
WITH detected AS MATERIALIZED ({LANGUAGES}),
    plain AS MATERIALIZED ({LEXICON_SCORES}),
    translated AS MATERIALIZED ({LABELLED_REVIEWS})
SELECT coalesce(lang, 'unknown') AS lang, count(*) AS n_reviews,
    count(*) FILTER (plain.sentiment_analysis = reviews.sentiment_analysis) AS n_agree_plain,
    count(*) FILTER (translated.sentiment_analysis = reviews.sentiment_analysis) AS n_agree_translated
FROM reviews JOIN detected USING (review_id) JOIN plain USING (review_id) JOIN translated USING (review_id)
WHERE reviews.sentiment_analysis IN (0, 1, 2) GROUP BY 1
"""
