"""DuckDB SQL for the exploratory report."""

from playlens.jobs.answers_sql import INTERACTIONS
from playlens.jobs.common_sql import KNOWN_PRICE, LABELS, tokens, top_n
from playlens.schemas import TABLE_SCHEMAS


def _column_profile_sql(table: str, column_ddl: str) -> str:
    column, data_type = column_ddl.split()
    value_expr = KNOWN_PRICE if column == "price" else column
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{data_type}' AS data_type,
        count(*) AS n_rows, count({value_expr}) AS n_non_null FROM {table}"""


def _is_content_word(word: str) -> str:
    return rf"regexp_matches({word}, '\pL') AND {word} NOT IN (SELECT token FROM stop_words)"


_GAME_LABELS = (
    f"SELECT id, unnest({LABELS}) AS label, {KNOWN_PRICE} AS price FROM games"
)

_ADJACENT_WORDS = f"""
SELECT review_id, user_id, item_id, len(words)::INT AS n_tokens, unnest(words[:-2]) AS word1, unnest(words[2:]) AS word2
FROM (SELECT *, {tokens("review")} AS words FROM reviews)
"""

COLUMN_PROFILES = " UNION ALL ".join(
    _column_profile_sql(table, column_ddl)
    for table in ("games", "reviews", "user_items")
    for column_ddl in TABLE_SCHEMAS[table].split(", ")
)

PRICE_SUMMARY = f"""
SELECT count(price) AS n, avg(price) AS mean, stddev_samp(price) AS std, min(price) AS min_price,
    quantile_cont(price, 0.25) AS q25, quantile_cont(price, 0.5) AS q50, quantile_cont(price, 0.75) AS q75,
    max(price) AS max_price,
    CASE WHEN count(price) < 3 THEN NULL WHEN min(price) = max(price) THEN 0 ELSE skewness(price) END AS skew
FROM (SELECT {KNOWN_PRICE} AS price FROM games)
"""

PRICE_BY_GENRE = f"""
SELECT genre, median(price) AS median_price, count(price) AS total_games
FROM (SELECT unnest(genres) AS genre, {KNOWN_PRICE} AS price FROM games) WHERE genre IS NOT NULL GROUP BY genre
"""

PRICE_BY_LABEL = f"""
SELECT label, median(price) AS median_price, count(price) AS total_games FROM ({_GAME_LABELS}) GROUP BY label
"""

TOP_LABELS = top_n(
    f"SELECT label, total_games FROM ({PRICE_BY_LABEL})", "total_games DESC, label", 20
)

LABEL_SHARE = f"""
SELECT label, count(*) AS n_games, n_games / any_value(n_all) AS share, share > 0.01 AS significant
FROM (SELECT label, (SELECT count(*) FROM games) AS n_all FROM ({_GAME_LABELS})) GROUP BY label
"""

SIGNIFICANT_LABELS = f"""
SELECT id, coalesce(list(label ORDER BY label) FILTER (label IS NOT NULL), []) AS labels,
    coalesce(list(label ORDER BY label) FILTER (significant), []) AS significant_labels
FROM games LEFT JOIN ({_GAME_LABELS}) USING (id) LEFT JOIN ({LABEL_SHARE}) USING (label) GROUP BY id
"""

TOP_DEVELOPERS = top_n(
    "SELECT developer, count(*) AS n_games FROM games WHERE developer IS NOT NULL GROUP BY ALL",
    "n_games DESC, developer",
    10,
)

REVIEWS_WITH_TITLES = f"""
SELECT review_id, user_id, posted, item_id, title, recommend, sentiment_analysis
FROM reviews LEFT JOIN (SELECT DISTINCT user_id, item_id, title FROM ({INTERACTIONS})) USING (user_id, item_id)
"""

FIRST_REVIEWS = f"SELECT * FROM ({REVIEWS_WITH_TITLES}) ORDER BY review_id LIMIT 5"

REVIEW_VALUE_COUNTS = """
SELECT column_name, value, count(*) AS n_reviews,
    (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value))::INT AS rank
FROM (
    SELECT 'recommend' AS column_name, recommend::VARCHAR AS value FROM reviews
    UNION ALL SELECT 'sentiment_analysis', sentiment_analysis::VARCHAR FROM reviews
) WHERE value IS NOT NULL GROUP BY column_name, value
"""

RECOMMEND_SENTIMENT_CROSSTAB = """
SELECT recommend, nullif(count(*) FILTER (sentiment_analysis = 0), 0) AS n_negative,
    nullif(count(*) FILTER (sentiment_analysis = 1), 0) AS n_neutral,
    nullif(count(*) FILTER (sentiment_analysis = 2), 0) AS n_positive
FROM reviews WHERE recommend IS NOT NULL AND sentiment_analysis IN (0, 1, 2) GROUP BY recommend
"""

TOP_TITLE_VOTES = top_n(
    f"""SELECT title, recommend, count(*) AS n_reviews FROM ({REVIEWS_WITH_TITLES})
    WHERE title IS NOT NULL AND recommend IS NOT NULL GROUP BY ALL""",
    "n_reviews DESC, title, recommend",
    10,
)

TOP_TITLES_BY_SENTIMENT = f"""
SELECT sentiment_analysis,
    (row_number() OVER (PARTITION BY sentiment_analysis ORDER BY count(*) DESC, title))::INT AS rank,
    title, count(*) AS n_reviews
FROM ({REVIEWS_WITH_TITLES}) WHERE title IS NOT NULL AND sentiment_analysis IN (0, 2)
GROUP BY sentiment_analysis, title QUALIFY rank <= 10
"""

WORD_FREQUENCIES = top_n(
    f"""SELECT word, count(*) AS n, count(*) / max(count(*)) OVER () AS weight
    FROM (SELECT unnest({tokens("review")}) AS word FROM reviews) WHERE {_is_content_word("word")} GROUP BY word""",
    "n DESC, word",
    200,
)

BIGRAM_FREQUENCIES = top_n(
    f"""SELECT word1, word2, count(*) AS n, word1 = word2 AS doubled FROM ({_ADJACENT_WORDS})
    WHERE {_is_content_word("word1")} AND {_is_content_word("word2")} GROUP BY word1, word2""",
    "n DESC, word1, word2",
    200,
)

_WITH_PHRASES = f"""
WITH words AS MATERIALIZED (
    SELECT word, count(*) AS n FROM (SELECT unnest({tokens("review")}) AS word FROM reviews)
    WHERE {_is_content_word("word")} GROUP BY word
),
pairs AS (
    SELECT p.*, one.n::DOUBLE AS a, other.n::DOUBLE AS b, (SELECT sum(n) FROM words)::DOUBLE AS total
    FROM (SELECT word1, word2, count(*) AS n FROM ({_ADJACENT_WORDS}) GROUP BY ALL) p
    JOIN words one ON one.word = word1 JOIN words other ON other.word = word2
),
cells AS (
    SELECT *, unnest([n, a - n, b - n, total - a - b + n]) AS cell,
        unnest([a * b, a * (total - b), (total - a) * b, (total - a) * (total - b)]) AS margins
    FROM pairs
),
phrases AS MATERIALIZED (
    SELECT word1, word2, n,
        2 * sum(CASE WHEN cell > 0 AND total NOT IN (a, b) THEN cell * ln(cell * total / margins) ELSE 0 END) AS score
    FROM cells GROUP BY word1, word2, n HAVING score > 30
),
terms AS (
    SELECT word1 || ' ' || word2 AS term, n FROM phrases
    UNION ALL
    SELECT word, (n - coalesce(lost, 0))::BIGINT FROM words LEFT JOIN (
        SELECT word, sum(n) AS lost FROM (SELECT unnest([word1, word2]) AS word, n FROM phrases) GROUP BY word
    ) USING (word)
),
cloud AS ({top_n("SELECT *, n / max(n) OVER () AS weight FROM terms WHERE n > 0", "n DESC, term", 200)})"""

WORD_CLOUD = f"{_WITH_PHRASES} SELECT * FROM cloud"

PHRASES = f"""{_WITH_PHRASES}
SELECT phrases.*, rank AS cloud_rank FROM phrases LEFT JOIN cloud ON term = word1 || ' ' || word2
"""

DOUBLED_WORD_REVIEWS = rf"""
SELECT review_id, user_id, item_id, first(word1 ORDER BY n DESC, word1) AS word, sum(n)::INT AS n_doublings, n_tokens
FROM (SELECT *, count(*) AS n FROM ({_ADJACENT_WORDS}) WHERE word1 = word2 GROUP BY ALL)
WHERE regexp_matches(word1, '\pL') GROUP BY ALL
"""

FIRST_USER_ITEMS = (
    "SELECT * FROM user_items ORDER BY user_id, id, item_name, playtime_forever LIMIT 5"
)

ENGAGED_PLAYS = "SELECT * FROM user_items WHERE playtime_forever > 50"

TOP_GAMES_BY_PLAYTIME = top_n(
    """SELECT item_name, sum(coalesce(playtime_forever, 0))::BIGINT AS playtime FROM user_items
    WHERE item_name IS NOT NULL GROUP BY ALL""",
    "playtime DESC, item_name",
    10,
)

TOP_USERS_BY_LIBRARY = top_n(
    "SELECT user_id, count(*) AS n_items FROM user_items WHERE user_id IS NOT NULL GROUP BY ALL",
    "n_items DESC, user_id",
    10,
)

TOP_ENGAGED_USERS = top_n(
    f"SELECT user_id, count(*) AS n_items FROM ({ENGAGED_PLAYS}) WHERE user_id IS NOT NULL GROUP BY ALL",
    "n_items DESC, user_id",
    10,
)

GAME_SCORECARD = """
SELECT id, title, play.*, opinion.* FROM games g,
LATERAL (
    SELECT count(DISTINCT user_id) AS n_owners, count(DISTINCT user_id) FILTER (playtime_forever > 50) AS n_engaged,
        coalesce(sum(playtime_forever), 0)::BIGINT AS playtime
    FROM user_items u WHERE u.id = g.id
) play,
LATERAL (
    SELECT count(*) AS n_reviews, avg(recommend::INT) AS recommend_share,
        count(*) FILTER (sentiment_analysis = 2 AND NOT recommend) AS n_false_positive,
        count(*) FILTER (sentiment_analysis = 0 AND recommend) AS n_false_negative
    FROM reviews WHERE item_id = g.id
) opinion
"""

_SECTIONS = {
    "profile_columns": COLUMN_PROFILES,
    "price_summary": PRICE_SUMMARY,
    "price_by_genre": PRICE_BY_GENRE,
    "price_by_label": PRICE_BY_LABEL,
    "top_labels": TOP_LABELS,
    "label_share": LABEL_SHARE,
    "top_developers": TOP_DEVELOPERS,
    "review_value_counts": REVIEW_VALUE_COUNTS,
    "top_title_votes": TOP_TITLE_VOTES,
    "top_titles_by_sentiment": TOP_TITLES_BY_SENTIMENT,
    "recommend_sentiment_crosstab": RECOMMEND_SENTIMENT_CROSSTAB,
    "word_frequencies": WORD_FREQUENCIES,
    "top_games_by_playtime": TOP_GAMES_BY_PLAYTIME,
    "top_users_by_library": TOP_USERS_BY_LIBRARY,
    "top_engaged_users": TOP_ENGAGED_USERS,
}

SECTION_SIZES = " UNION ALL ".join(
    f"SELECT '{name}' AS section, count(*) AS n_rows FROM ({query})"
    for name, query in _SECTIONS.items()
)
