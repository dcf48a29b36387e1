"""DuckDB SQL for the incremental loads."""

from playlens.jobs.ingest_sql import CLEAN_GAMES

MERGED_CATALOG = f"""
WITH delivered AS ({CLEAN_GAMES})
SELECT d.*, CASE
    WHEN g.id IS NULL THEN 'inserted'
    WHEN (d.title, d.url, d.genres, d.tags, d.developer, d.release_date)
        IS NOT DISTINCT FROM (g.title, g.url, g.genres, g.tags, g.developer, g.release_date)
        AND abs(d.price - g.price) <= 0.000001 THEN 'unchanged'
    ELSE 'updated' END AS action
FROM delivered d LEFT JOIN games g ON d.id = g.id
UNION ALL
SELECT *, 'kept' FROM games WHERE id NOT IN (SELECT id FROM delivered)
"""

SENTIMENT_COUNT_CHANGES = """
SELECT *, (sum(n_added) OVER (PARTITION BY year, sentiment_analysis ORDER BY load_year))::BIGINT AS n_reviews
FROM (
    SELECT year(loaded_at)::INT AS load_year, year(posted)::INT AS year, sentiment_analysis, count(*) AS n_added
    FROM reviews WHERE posted IS NOT NULL AND sentiment_analysis IN (0, 1, 2) GROUP BY ALL
)
"""
