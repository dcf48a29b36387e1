"""DuckDB SQL expressions shared by the reference queries."""

# Unicode whitespace, for use inside a regex character class.
WHITESPACE_CHARS = r"\s\x0b\pZ\x1c-\x1f\x{85}"

# A game's sorted, distinct labels; null only if both genres and tags are null.
LABELS = """CASE WHEN genres IS NOT NULL OR tags IS NOT NULL
    THEN list_sort(list_distinct(list_concat(coalesce(genres, []), coalesce(tags, [])))) END"""

# The price, with NaN replaced by null.
KNOWN_PRICE = "CASE WHEN NOT isnan(price) THEN price END"


def strip(expr: str) -> str:
    """Return SQL that trims leading and trailing whitespace from ``expr``."""
    return f"regexp_replace({expr}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def tokens(expr: str) -> str:
    """Return SQL that splits ``expr`` into a list of lowercase tokens."""
    return rf"[lower(token) FOR token IN regexp_extract_all(coalesce({expr}, ''), '[\pL\pN_'']+')]"


def parse_id(expr: str) -> str:
    """Return SQL that parses ``expr`` as a BIGINT if it is all digits and fits in 64 bits."""
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]+') THEN try_cast({expr} AS BIGINT) END"


def decimal(expr: str) -> str:
    """Return SQL that parses ``expr`` as a DOUBLE if it is a decimal number."""
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS DOUBLE) END"


def release_date(expr: str) -> str:
    """Return SQL that parses ``expr`` as a DATE if it matches a release date format."""
    return f"""try_strptime({strip(expr)}, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%B %d, %Y', '%b %d, %Y',
        '%d %b, %Y', '%d %b %Y', '%d %B %Y', '%b %Y', '%B %Y', '%Y'])::DATE"""


def unescape(expr: str) -> str:
    """Return SQL that decodes the HTML entities in ``expr``, limited to those the store is known to use."""
    entities = {
        "&nbsp;": "\xa0",
        "&quot;": '"',
        "&#x27;": "''",
        "&lt;": "<",
        "&gt;": ">",
        "&eacute;": "é",
        "&#239;": "ï",
    }
    for entity, character in {**entities, "&amp;": "&"}.items():
        expr = f"replace({expr}, '{entity}', '{character}')"
    return expr


def top_n(query: str, order_by: str, n: int) -> str:
    """Return SQL for the top ``n`` rows of ``query`` by ``order_by``, with ``rank`` as the first column."""
    return f"SELECT (row_number() OVER (ORDER BY {order_by}))::INT AS rank, * FROM ({query}) QUALIFY rank <= {n}"
