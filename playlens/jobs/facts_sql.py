"""DuckDB SQL for the playtime restatement report, computed from a full diff of the old and new facts."""

from playlens.jobs.answers_sql import genre_playtime
from playlens.jobs.loads_sql import MERGED_CATALOG

SLICE_CHANGES = f"""
WITH merged AS MATERIALIZED ({MERGED_CATALOG}),
facts AS (
    SELECT user_id, id, genre, year, playtime AS amount, count_if(is_old) AS n_old, count_if(NOT is_old) AS n_new
    FROM (
        SELECT *, true AS is_old FROM ({genre_playtime("games")})
        UNION ALL SELECT *, false FROM ({genre_playtime("merged")})
    ) GROUP BY ALL
)
SELECT genre, year, sum(n_old)::BIGINT AS old_n_rows, sum(n_old * amount)::BIGINT AS old_playtime,
    sum(n_new)::BIGINT AS n_rows, sum(n_new * amount)::BIGINT AS playtime,
    CASE WHEN sum(n_old) = 0 THEN 'added' WHEN sum(n_new) = 0 THEN 'removed'
        WHEN bool_and(n_old = n_new) THEN 'unchanged' ELSE 'changed' END AS change
FROM facts GROUP BY genre, year
"""
