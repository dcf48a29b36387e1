"""DuckDB SQL for the catalog dump jobs. The other two dumps contain Python literals, which SQL cannot parse."""

from playlens.jobs.common_sql import decimal, parse_id, release_date, strip, unescape
from playlens.jobs.pages_sql import PAGE_FIELDS_AND_PRICES

_TEXT_FIELDS = (
    "id",
    "title",
    "url",
    "price",
    "developer",
    "release_date",
    "reviews_url",
    "app_name",
    "publisher",
)
_LIST_FIELDS = ("genres", "tags", "specs")


def _text_field(name: str) -> str:
    return f"""CASE WHEN json_type(line, '{name}') = 'VARCHAR' THEN nullif(line ->> '{name}', 'NaN')
        ELSE nullif(regexp_extract(line, '"{name}": *(-?[0-9][-+.eE0-9]*)', 1), '') END AS {name}"""


def _list_field(name: str) -> str:
    return f"CASE WHEN json_type(line, '{name}') = 'ARRAY' THEN (line -> '{name}')::VARCHAR[] END AS {name}"


def _parse_price(text: str) -> str:
    amount = rf"try_cast(regexp_extract({text}, '[0-9]+(\.[0-9][0-9])?') AS DOUBLE)"
    return f"coalesce({decimal(strip(text))}, CASE WHEN split_part({text}, ' ', 1) = 'Starting' THEN {amount} END, 0)"


def _blank_to_null(text: str) -> str:
    return f"CASE WHEN {text} NOT IN ('', ' ', '  ') THEN {text} END"


DELIVERED_GAMES = f"""
WITH good AS MATERIALIZED (
    SELECT * FROM game_dump WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END
), fields AS (
    SELECT line_no, {", ".join([*map(_text_field, _TEXT_FIELDS), *map(_list_field, _LIST_FIELDS)])},
        nullif(json_type(line, 'early_access') = 'BOOLEAN', false) AS early_access
    FROM good
)
SELECT line_no, id, title, url, genres, tags, price, developer, release_date FROM fields
WHERE {" + ".join(f"({name} IS NOT NULL)::INT" for name in (*_TEXT_FIELDS, *_LIST_FIELDS, "early_access"))} >= 5
"""

DEDUPLICATED_GAMES = f"""
WITH keyed AS (
    SELECT * REPLACE (
        {parse_id("coalesce(id, regexp_extract(url, '[0-9]+'))")} AS id,
        coalesce(title, replace(replace(string_split(url, '/')[-2], '_', ' '), '  ', ' ')) AS title
    ) FROM ({DELIVERED_GAMES})
), listed AS (
    SELECT id, line_no, {_blank_to_null("title")} AS title, {_blank_to_null("url")} AS url, genres, tags,
        {_blank_to_null("price")} AS price, {_blank_to_null("developer")} AS developer,
        {_blank_to_null("release_date")} AS release_date
    FROM keyed WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no) = 1
)
SELECT *, title IS NULL OR url IS NULL OR genres IS NULL OR tags IS NULL OR price IS NULL OR developer IS NULL
    OR release_date IS NULL AS incomplete
FROM listed
"""

CLEAN_GAMES = f"""
WITH filled AS (
    SELECT g.id, coalesce(g.title, p.title) AS title, g.url, coalesce(g.genres, p.genres) AS genres,
        coalesce(g.tags, p.tags) AS tags,
        CASE WHEN g.price IS NULL THEN coalesce(p.price, 0) ELSE {_parse_price("g.price")} END AS price,
        coalesce(g.developer, p.developer) AS developer,
        CASE WHEN g.release_date IS NULL OR (incomplete AND starts_with(g.release_date, 'Soon'))
            THEN p.release_date ELSE g.release_date END AS release_date
    FROM ({DEDUPLICATED_GAMES}) g LEFT JOIN ({PAGE_FIELDS_AND_PRICES}) p ON CASE WHEN incomplete THEN g.url END = p.url
)
SELECT id, nullif(title, '') AS title, url, [{unescape("genre")} FOR genre IN genres] AS genres,
    [{unescape("tag")} FOR tag IN tags] AS tags, price, nullif(developer, '') AS developer,
    {release_date("release_date")} AS release_date
FROM filled
"""

PARSED_PRICES = f"""
SELECT price_text, {_parse_price("price_text")} AS price, count(*) AS n_lines
FROM (SELECT price AS price_text FROM ({DELIVERED_GAMES})) WHERE price_text IS NOT NULL GROUP BY price_text
"""

PARSED_DATES = f"""
SELECT date_text, {release_date("date_text")} AS release_date, count(*) AS n_lines
FROM (SELECT release_date AS date_text FROM ({DELIVERED_GAMES})) WHERE date_text IS NOT NULL GROUP BY date_text
"""
