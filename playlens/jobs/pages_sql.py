"""DuckDB SQL for the page jobs. The regexes handle the store's standard markup, not arbitrary HTML."""

from playlens.jobs.common_sql import (
    WHITESPACE_CHARS,
    decimal,
    release_date,
    strip,
    unescape,
)


def _inner_html(tag: str, attribute: str) -> str:
    """Build SQL for the first matching element's inner HTML, allowing one leading nested element with the same tag."""
    return f"regexp_extract_all(html, '(?is)<{tag} [^>]*{attribute}[^>]*>((?:<{tag}.*?</{tag}>)?.*?)</{tag}>', 1)[1]"


def _inner_html_by_class(class_name: str) -> str:
    return _inner_html("div", f'class="(?:[^"]* )?{class_name}(?: [^"]*)?"')


def _extract_text(markup: str) -> str:
    return unescape(f"regexp_replace({markup}, '<[^>]*>', '', 'g')")


def _extract_link_texts(markup: str) -> str:
    return f"[{_extract_text('link')} FOR link IN regexp_extract_all({markup}, '(?is)<a(?: [^>]*)?>(.*?)</a>', 1)]"


_PAGE_ATTRIBUTES = f"""
WITH current AS (
    SELECT url, fetch_id, regexp_replace(html, '(?is)<!--.*?-->|<script.*?</script>', '', 'g') AS html
    FROM store_pages WHERE status = 200
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
), found AS (
    SELECT url, fetch_id,
        {_extract_text(_inner_html("div", "id=.?appHubAppName"))} AS title,
        {_extract_text(_inner_html_by_class("date"))} AS release_date,
        {_extract_link_texts(_inner_html("div", "id=.?developers_list"))}[1] AS developer,
        {_extract_link_texts(_inner_html("div", 'class="glance_tags popular_tags"'))} AS tags,
        {_extract_link_texts(_inner_html("span", "data-panel=[^>]*flow-children[^>]*row"))} AS genres,
        {_extract_text(_inner_html_by_class("discount_original_price"))} AS discount,
        {_extract_text(_inner_html_by_class("game_purchase_action_bg"))} AS purchase
    FROM current
), worded AS (
    SELECT *, translate(regexp_extract_all(coalesce(discount, purchase), '[^{WHITESPACE_CHARS}]+')[2], ',.', '.') AS word
    FROM found
)
SELECT url, fetch_id, title, release_date, developer, [{strip("tag")} FOR tag IN tags] AS tags,
    CASE WHEN genres[1] NOT IN (e'\\nUnder ARS$ 140\\n', e'\\nUnder ARS$ 70\\n') THEN genres END AS genres,
    discount IS NOT NULL AS discounted,
    coalesce({decimal("word")} / 100, CASE WHEN discount IS NULL AND word IS NOT NULL THEN 0 END) AS price
FROM worded
"""

PAGE_FIELDS = f"SELECT url, fetch_id, title, release_date, developer, tags, genres FROM ({_PAGE_ATTRIBUTES})"

PAGE_PRICES = f"SELECT url, fetch_id, discounted, price FROM ({_PAGE_ATTRIBUTES})"

PAGE_FIELDS_AND_PRICES = f"SELECT * EXCLUDE (discounted) FROM ({_PAGE_ATTRIBUTES})"

INCOMPLETE_GAMES = """
SELECT * FROM games
WHERE title IS NULL OR url IS NULL OR genres IS NULL OR tags IS NULL OR price IS NULL OR developer IS NULL
    OR release_date IS NULL
"""

BACKFILLED_GAMES = f"""
WITH page AS (
    SELECT url, nullif(title, '') AS title, genres, tags, price, nullif(developer, '') AS developer,
        {release_date("release_date")} AS release_date
    FROM ({PAGE_FIELDS_AND_PRICES})
)
SELECT g.id, coalesce(g.title, p.title) AS title, g.url, coalesce(g.genres, p.genres) AS genres,
    coalesce(g.tags, p.tags) AS tags, coalesce(g.price, p.price) AS price,
    coalesce(g.developer, p.developer) AS developer, coalesce(g.release_date, p.release_date) AS release_date,
    [name FOR name IN [
        CASE WHEN g.developer IS NULL AND p.developer IS NOT NULL THEN 'developer' END,
        CASE WHEN g.genres IS NULL AND p.genres IS NOT NULL THEN 'genres' END,
        CASE WHEN g.price IS NULL AND p.price IS NOT NULL THEN 'price' END,
        CASE WHEN g.release_date IS NULL AND p.release_date IS NOT NULL THEN 'release_date' END,
        CASE WHEN g.tags IS NULL AND p.tags IS NOT NULL THEN 'tags' END,
        CASE WHEN g.title IS NULL AND p.title IS NOT NULL THEN 'title' END
    ] IF name IS NOT NULL] AS filled
FROM games g LEFT JOIN page p ON g.url = p.url
"""

ORPHAN_ITEMS = """
SELECT *, url IN (SELECT url FROM store_pages WHERE status = 200) AS has_page
FROM (
    SELECT item_id, count(*) AS n_reviews, 'https://store.example/app/' || item_id AS url
    FROM reviews WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT id FROM games) GROUP BY item_id
)
"""

PAGE_FETCH_WORKLIST = f"""
WITH wanted AS (
    SELECT url, max(reason) AS reason
    FROM (SELECT url, 'incomplete' AS reason FROM ({INCOMPLETE_GAMES}) UNION SELECT url, 'orphan' FROM ({ORPHAN_ITEMS}))
    WHERE url IS NOT NULL GROUP BY url
)
SELECT url, reason, count(fetch_id) AS attempts, first(status ORDER BY fetched_at DESC, fetch_id DESC) AS last_status
FROM wanted LEFT JOIN store_pages USING (url)
GROUP BY url, reason HAVING count(*) FILTER (status = 200) = 0
"""
