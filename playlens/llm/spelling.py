"""Group spelling variants by mapping rare words to much more frequent words at edit distance 1.

Edits are found by dense prefix-suffix comparison of word blocks (see ``edit_tiles``). Comparing all blocks of a
vocabulary would take quadratic time, so words are first grouped by blocking keys called *cells*: an edit falls in one
third of the longer word, and both words match on the other two thirds, so no pair is missed. Small cells share a tile,
and oversized cells are split into blocks, with one tile per pair of blocks.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.llm.edit_tiles import PARTS, compare_tile
from playlens.llm.rows import text_or_empty
from playlens.operators.joins import lookup_join
from playlens.operators.sizing import spread
from playlens.sources.scratch import materialize, short_lived

# Word characters, written as the body of a regex character class.
LATIN_LETTERS = r"A-Za-zÀ-ÿ"

TILE_WORDS = 2048


def extract_word_occurrences(
    docs: DataFrame, min_length: int = 1, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return ``(doc_id, word)`` for each maximal run of at least ``min_length`` letters, lowercasing only A-Z.

    Texts are not truncated, null or empty texts yield no words, and duplicate rows are counted separately.
    Other columns are dropped.
    """
    words = F.regexp_extract_all(
        text_or_empty("text"), F.lit(f"[{letters}]{{{min_length},}}+"), 0
    )
    word = F.col("word")
    # lower() is much faster than translate(), but would also change accented capitals.
    translated = F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
    lowercased = F.when(
        F.octet_length(word) == F.length(word), F.lower(word)
    ).otherwise(translated)
    return docs.select("doc_id", F.explode(words).alias("word")).withColumn(
        "word", lowercased
    )


def group_variants(
    occurrences: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    dominance: float = 5,
    tile_words: int = TILE_WORDS,
) -> DataFrame:
    """Group spelling variants and return ``(word, form, root, n, n_near, form_n)`` for each word.

    Only words with at least ``min_length`` code points and ``min_count`` occurrences are included. Two words are
    neighbors if they differ by one inserted, deleted or substituted code point. A word's ``form`` is its most frequent
    neighbor (ties broken by code-point order), provided that neighbor occurs at least ``dominance * n`` times;
    otherwise ``form`` and ``form_n`` are null. ``root`` is the end of the chain of forms and may be the word itself.

    Null and empty words are ignored, as are all other columns. Word length is unbounded. Empty input gives no rows.
    """
    if dominance <= 1:
        raise ValueError(
            "The dominance must be above 1, or forms could go round in a circle"
        )
    all_counts = occurrences.groupBy("word").agg(
        F.count_if(F.length("word") >= max(min_length, 1)).alias("n")
    )
    with short_lived() as persist_result:
        counts = materialize(all_counts.filter(F.col("n") >= max(min_count, 1)))
        is_variant = F.col("nearest_n") >= dominance * F.col("n")
        word_forms = counts.join(
            find_near_words(counts, tile_words), "word", "left"
        ).select(
            "word",
            F.when(is_variant, F.col("nearest")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_variant, F.col("nearest_n")).alias("form_n"),
        )
        word_forms = materialize(word_forms)
        with_roots = word_forms.join(
            _resolve_roots(word_forms), "word", "left"
        ).withColumn("root", F.coalesce("root", "word"))
        return persist_result(
            with_roots.select("word", "form", "root", "n", "n_near", "form_n")
        )


def find_near_words(counts: DataFrame, tile_words: int = TILE_WORDS) -> DataFrame:
    """Return ``(word, n_near, nearest, nearest_n)`` for each word with a neighbor at edit distance 1.

    ``counts`` should be a materialized DataFrame of ``(word, n)``.
    """
    word_cells = spread(counts, "word").select(
        "word", "n", F.inline(_cells(F.col("word")))
    )
    # Skip cells whose words are all one shorter than the cell's length: they are compared in cells of their own length.
    has_pairs = (F.count("*") > 1) & F.bool_or(F.length("word") == F.col("longer"))
    cell_sizes = materialize(
        word_cells.groupBy("cell")
        .agg(F.when(has_pairs, F.count("*")).alias("size"))
        .dropna()
    )
    n_shared_tiles = math.ceil(
        (cell_sizes.agg(F.sum("size")).first()[0] or 1) / tile_words
    )

    n_blocks = F.ceil(F.col("size") / tile_words)
    word_blocks = lookup_join(word_cells, cell_sizes, "cell").withColumn(
        "block", F.pmod(F.xxhash64("word"), n_blocks)
    )
    word_blocks = word_blocks.withColumn(
        "other_block", F.explode(F.sequence(F.lit(0), n_blocks - 1))
    )
    tile_key = {
        "place": F.when(n_blocks == 1, F.pmod("cell", F.lit(n_shared_tiles))).otherwise(
            F.col("cell")
        ),
        "low": F.least("block", "other_block"),
        "high": F.greatest("block", "other_block"),
    }
    schema = "word string, n_near bigint, nearest string, nearest_n bigint"
    matches = (
        word_blocks.withColumns(tile_key)
        .drop("size")
        .groupBy(*tile_key)
        .applyInArrow(compare_tile, schema)
    )
    return matches.groupBy("word").agg(
        F.sum("n_near").alias("n_near"),
        F.min(F.struct(-F.col("nearest_n"), "nearest"))["nearest"].alias("nearest"),
        F.max("nearest_n").alias("nearest_n"),
    )


def _cells(word: Column) -> Column:
    """Build ``(longer, part, cell)`` blocking keys, one per omitted part, as both the longer and shorter of a pair."""

    def build_cell(length_diff: int, part: int) -> Column:
        longer_length = F.length(word) + length_diff
        start, stop = (
            F.floor(longer_length * boundary / PARTS).cast("int")
            for boundary in (part, part + 1)
        )
        cell_hash = F.xxhash64(
            longer_length,
            F.lit(part),
            F.left(word, start),
            F.right(word, longer_length - stop),
        )
        return F.struct(
            longer_length.alias("longer"),
            F.lit(part).alias("part"),
            cell_hash.alias("cell"),
        )

    return F.array(
        *[
            build_cell(length_diff, part)
            for length_diff in (0, 1)
            for part in range(PARTS)
        ]
    )


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Return ``(word, root)`` for each word that has a form, using pointer doubling."""
    links = word_forms.select("word", F.col("form").alias("root")).dropna()
    while True:
        next_hops = materialize(
            lookup_join(links, links.toDF("root", "further"), "root", "left")
        )
        links = next_hops.select("word", F.coalesce("further", "root").alias("root"))
        if next_hops.dropna(subset="further").isEmpty():
            return links
