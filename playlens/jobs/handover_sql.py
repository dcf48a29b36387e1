"""DuckDB SQL for the CSV round trips: values are preserved, except that empty strings and NaN become null."""

from playlens.jobs.common_sql import KNOWN_PRICE

REVIEWS_AFTER_CSV = """
SELECT review_id, nullif(user_id, '') AS user_id, posted, item_id, recommend, nullif(review, '') AS review,
    sentiment_analysis
FROM reviews
"""

GAMES_AFTER_CSV = f"""
SELECT id, nullif(title, '') AS title, nullif(url, '') AS url, genres, tags, {KNOWN_PRICE} AS price,
    nullif(developer, '') AS developer, release_date
FROM games
"""
