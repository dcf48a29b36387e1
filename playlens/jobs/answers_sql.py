"""DuckDB reference queries for the genre and year answer tables and the interactions table."""

from playlens.jobs.common_sql import KNOWN_PRICE, LABELS, parse_id, strip
from playlens.jobs.pages_sql import ORPHAN_ITEMS, PAGE_FIELDS_AND_PRICES


def genre_playtime(games_table: str) -> str:
    """Return SQL for the playtime fact table, using ``games_table`` as the game catalog."""
    return f"""
SELECT * FROM (
    SELECT user_id, id, unnest(genres) AS genre, year(release_date)::INT AS year, playtime_forever AS playtime
    FROM user_items JOIN {games_table} USING (id)
    WHERE item_name IS NOT NULL AND playtime_forever IS NOT NULL AND user_id IS NOT NULL AND release_date IS NOT NULL
) WHERE {strip("genre")} <> ''
"""


GENRE_PLAYTIME = genre_playtime("games")

PLAYTIME_BY_GENRE_YEAR = f"""
SELECT genre, year, sum(playtime)::BIGINT AS playtime, count(*) AS n_rows FROM ({GENRE_PLAYTIME}) GROUP BY ALL
"""

PLAYTIME_BY_USER_GENRE = f"""
SELECT genre, user_id, year, sum(playtime)::BIGINT AS playtime FROM ({GENRE_PLAYTIME}) GROUP BY ALL
"""

PEAK_YEAR_BY_GENRE = f"""
SELECT genre, year, playtime FROM ({PLAYTIME_BY_GENRE_YEAR})
QUALIFY row_number() OVER (PARTITION BY genre ORDER BY playtime DESC, year) = 1
"""

TOP_USER_BY_GENRE = f"""
SELECT genre, user_id, year, playtime
FROM (SELECT *, sum(playtime) OVER (PARTITION BY genre, user_id) AS total FROM ({PLAYTIME_BY_USER_GENRE}))
QUALIFY rank() OVER (PARTITION BY genre ORDER BY total DESC, user_id) = 1
"""

REVIEW_COUNTS = """
SELECT year(posted)::INT AS year, recommend, item_id, count(user_id) AS n_reviews FROM reviews
WHERE posted IS NOT NULL AND recommend IS NOT NULL AND item_id IS NOT NULL GROUP BY ALL
"""

TOP_GAMES_BY_YEAR = f"""
SELECT year, recommend,
    (row_number() OVER (PARTITION BY year, recommend ORDER BY n_reviews DESC, item_id))::INT AS position,
    item_id, n_reviews
FROM ({REVIEW_COUNTS}) QUALIFY position <= 3
"""

MOST_RECOMMENDED_BY_YEAR = f"""
SELECT year, position, item_id, {strip("title")} AS title, n_reviews
FROM ({TOP_GAMES_BY_YEAR}) LEFT JOIN games ON item_id = id WHERE recommend
"""

LEAST_RECOMMENDED_BY_YEAR = f"""
SELECT year, position, item_id,
    {strip("coalesce(title, (SELECT min(item_name) FROM user_items u WHERE u.id = item_id))")} AS title, n_reviews
FROM ({TOP_GAMES_BY_YEAR}) LEFT JOIN games ON item_id = id WHERE NOT recommend
"""

SENTIMENT_BY_YEAR = """
SELECT year(posted)::INT AS year, sentiment_analysis,
    ['Negative', 'Neutral', 'Positive'][sentiment_analysis + 1] AS sentiment, count(*) AS n_reviews
FROM reviews WHERE posted IS NOT NULL AND sentiment_analysis IN (0, 1, 2) GROUP BY ALL
"""

ALL_ANSWERS = f"""
SELECT 'peak_year_by_genre' AS answer, genre AS subject, year AS entry, NULL::VARCHAR AS name, playtime AS amount
FROM ({PEAK_YEAR_BY_GENRE})
UNION ALL SELECT 'top_user_by_genre', genre, year, user_id, playtime FROM ({TOP_USER_BY_GENRE})
UNION ALL SELECT 'most_recommended_by_year', year::VARCHAR, position, title, n_reviews
FROM ({MOST_RECOMMENDED_BY_YEAR})
UNION ALL SELECT 'least_recommended_by_year', year::VARCHAR, position, title, n_reviews
FROM ({LEAST_RECOMMENDED_BY_YEAR})
UNION ALL SELECT 'sentiment_by_year', year::VARCHAR, sentiment_analysis, sentiment, n_reviews FROM ({SENTIMENT_BY_YEAR})
"""

ANSWERED_REQUESTS = f"""
WITH nested AS (
    SELECT answer, subject, list(struct_pack(entry, name, amount) ORDER BY entry) AS entries
    FROM ({ALL_ANSWERS}) GROUP BY ALL
), asked AS (
    SELECT DISTINCT request_id, endpoint, CASE WHEN endpoint LIKE '%genre' THEN lower({strip("argument")})
        ELSE ({parse_id(strip("argument"))})::VARCHAR END AS sought
    FROM api_requests
    WHERE endpoint IN ('peak_year_by_genre', 'top_user_by_genre', 'most_recommended_by_year',
        'least_recommended_by_year', 'sentiment_by_year')
)
SELECT request_id, endpoint, subject IS NOT NULL AS found, subject, coalesce(entries, []) AS entries
FROM asked LEFT JOIN nested ON endpoint = answer AND sought = lower(subject)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY subject) = 1
"""

INTERACTIONS = f"""
WITH described AS (
    SELECT id AS item_id, title, genres, tags, price, developer FROM games
    UNION ALL
    SELECT item_id, title, genres, tags, price, developer
    FROM ({ORPHAN_ITEMS}) JOIN ({PAGE_FIELDS_AND_PRICES}) USING (url)
)
SELECT review_id, user_id, title, item_id, coalesce({KNOWN_PRICE}, 0) AS price, developer,
    {LABELS} AS labels, sentiment_analysis
FROM reviews JOIN described USING (item_id)
WHERE title IS NOT NULL AND developer IS NOT NULL AND labels IS NOT NULL
"""
