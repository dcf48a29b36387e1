"""Allow or block URLs using host and path rules, for rule lists of any size.

With its labels reversed, a host such as ``com.example.`` is a prefix of all its subdomains. One prefix-matching pass
(``prefix_sweep``) finds the rule hosts that match a URL, and a second finds the matching paths under each of them.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.llm.prefix_sweep import find_matching_prefixes
from playlens.llm.rows import text_or_empty, pack, unpack_rows
from playlens.operators.joins import lookup_join
from playlens.sources.scratch import short_lived

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` of ``url``, the best matching ``rule`` (its host and path), and its ``verdict``.

    ``rules`` has rows of ``(host, path, verdict)``. A rule matches its host and all subdomains when its path is a
    prefix of the URL's path. An empty or null host or path is a wildcard. The longest rule takes precedence, with ties
    broken by the longer host, then by block over allow. If no rule matches, ``rule`` is null and the verdict is
    ``default``.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with A-Z lowercased; the path continues
    to ``?``, ``#`` or the end. Both are empty if the URL is null or has no ``://``. Rules with a null verdict are
    ignored, and duplicate URLs are evaluated once.
    """
    url = text_or_empty("url")
    host = _lower_ascii(F.regexp_extract(url, _HOST_PATH_PATTERN, 1))
    path = F.regexp_extract(url, _HOST_PATH_PATTERN, 2)
    parsed_pages = pack(pages, host=host, path=path)
    with short_lived() as retain:
        verdicts = retain(
            _match_rules(parsed_pages.select("host", "path").distinct(), rules)
        )
    return unpack_rows(
        lookup_join(parsed_pages, verdicts, ["host", "path"], "left"),
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("rule"),
        verdict=F.coalesce("verdict", F.lit(default)),
    )


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a short list of ``(verdict, host, path)`` tuples."""
    rule_array = F.array(*[F.struct(*map(F.lit, rule)) for rule in rules])
    typed_rules = rule_array.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(typed_rules))


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``(host, path, rule, verdict)`` for each URL that matches at least one rule."""
    host, path = F.col("host"), F.col("path")
    rules = rules.select(
        _lower_ascii(text_or_empty("host")).alias("host"),
        text_or_empty("path").alias("path"),
        "verdict",
    )
    rules = rules.dropna().groupBy(host, path).agg(F.max("verdict").alias("verdict"))
    host_key = F.when(host == "", "").otherwise(
        F.concat_ws(".", F.reverse(F.split(host, r"\.")), F.lit(""))
    )

    host_matches = find_matching_prefixes(
        urls.select(host_key.alias("key"), F.struct(host, path).alias("point")),
        rules.select(host_key.alias("prefix"), host_key.alias("value")).distinct(),
    ).select("point", F.explode("stack").alias("ruled_host"))

    rule_text = F.concat(host, path)
    precedence = F.struct(
        F.length(rule_text).alias("length"),
        F.length(host).alias("depth"),
        rule_text.alias("rule"),
        "verdict",
    )
    # Hosts never contain "?", so this delimiter keeps a host's path keys from colliding with its subdomains.
    path_matches = find_matching_prefixes(
        host_matches.select(
            F.concat_ws("?", "ruled_host", "point.path").alias("key"), "point"
        ),
        rules.select(
            F.concat_ws("?", host_key, path).alias("prefix"), precedence.alias("value")
        ),
    )
    candidates = path_matches.select(
        "point.*", F.try_element_at("stack", F.lit(-1)).alias("innermost")
    ).dropna()
    best_matches = candidates.groupBy(host, path).agg(
        F.max("innermost").alias("winner")
    )
    return best_matches.select(host, path, "winner.rule", "winner.verdict")


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
