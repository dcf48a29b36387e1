"""DuckDB reference queries for the output of streaming jobs that have no batch equivalent."""

from playlens.jobs.answers_sql import ANSWERED_REQUESTS
from playlens.jobs.sentiment_sql import LABELLED_REVIEWS

YEARLY_SENTIMENT = f"""
SELECT year(posted)::INT AS year, sentiment_analysis, count(*) AS n_reviews
FROM ({LABELLED_REVIEWS}) WHERE posted IS NOT NULL GROUP BY ALL
"""

HOURLY_TRAFFIC = f"""
SELECT requested_at::DATE AS request_date, hour(requested_at)::INT AS request_hour, endpoint,
    count(*) AS n_requests, count(*) FILTER (NOT found) AS n_not_found
FROM ({ANSWERED_REQUESTS}) JOIN (SELECT DISTINCT request_id, requested_at FROM api_requests) USING (request_id)
GROUP BY ALL
"""
