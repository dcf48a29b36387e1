"""Detect benchmark passages in training documents using spaced seeds, allowing a few word substitutions.

A mask such as ``1111011`` hashes the words at its ones and ignores those at its zeros. Both sides are hashed at every
position and joined on the hash, then the context of each hit is compared. The masks are validated to produce a hit for
any placement of substitutions (Kucherov, Noé and Roytberg, "Multiseed lossless filtration", 2005), so no overlap is
missed. Training seeds are prefiltered with a Bloom filter of the benchmark seeds, so very few are shuffled.

A seed in a template shared by many questions is a hot join key. Around such seeds, whole windows are hashed instead,
under every mask that ignores exactly the allowed substitutions. Equal hashes then imply an overlap, whatever the item.
"""

from __future__ import annotations

import json
import warnings
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.functions.arrays import evaluate_once
from playlens.llm import spans
from playlens.llm.rows import DOCUMENT_KEY, text_or_empty, pack_documents, unpack_rows
from playlens.operators import prefilter
from playlens.operators.joins import lookup_join
from playlens.sources.scratch import materialize, short_lived

# Scripts written without spaces: Thai and Lao, Myanmar, Khmer, kana, and the Han character blocks.
_UNSPACED_SCRIPT_CHARS = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{323AF}"

# Case and punctuation often change when a question is quoted, so tokenization ignores them.
_TOKEN_PATTERN = rf"[\p{{L}}\p{{M}}\p{{N}}&&[\x00-\u0DFF[^{_UNSPACED_SCRIPT_CHARS}]]]++|[\p{{L}}\p{{N}}]\p{{M}}*+"

# Fallbacks for items too short for the configured masks. The first lossless mask is used.
_SHORT_MASKS = ("1110111", "11011", "1111", "111", "11", "1")

# Maximum number of distinct contexts a hit is compared with. A seed with more is treated as a hot key.
MAX_SURROUNDINGS = 32

# The Bloom filter is probed for every word of the corpus. At this size it still rejects 99% of the seeds when the
# benchmark has ten million words.
_FILTER_SLOT_BITS = 22


def _get_mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapConfig:
    """Defines an overlap as ``window`` aligned words with at most ``substitutions`` mismatches.

    Shorter items are matched in full, with the allowed substitutions scaled proportionally and rounded down. Items with
    fewer than ``shortest`` words, such as "Paris", are too short to indicate a leak.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111011", "111010011")
    shortest: int = 4

    def __post_init__(self) -> None:
        if not 1 <= self.shortest <= self.window:
            raise ValueError(
                "The shortest item must have between one word and a whole window"
            )
        if not self._miss_nothing(self.masks, self.window):
            raise ValueError(
                f"The masks {self.masks} miss an overlap with {self.substitutions} substitutions"
            )

    def swaps(self, width: int) -> list[tuple[int, ...]]:
        """Return every combination of positions for the substitutions allowed in ``width`` words."""
        return list(
            combinations(range(width), width * self.substitutions // self.window)
        )

    @cached_property
    def masks_by_width(self) -> dict[int, tuple[str, ...]]:
        """Map each window width to masks that detect every overlap of that width."""
        choices = [self.masks, *[(mask,) for mask in _SHORT_MASKS]]
        widths = range(self.shortest, self.window + 1)
        return {
            width: next(masks for masks in choices if self._miss_nothing(masks, width))
            for width in widths
        }

    @property
    def margin(self) -> int:
        """The maximum offset of a seed from the start of a window that contains it."""
        return max(
            width - len(mask)
            for width, masks in self.masks_by_width.items()
            for mask in masks
        )

    def _miss_nothing(self, masks: tuple[str, ...], width: int) -> bool:
        placements = [
            {shift + offset for offset in _get_mask_offsets(mask)}
            for mask in masks
            for shift in range(width - len(mask) + 1)
        ]
        return all(
            any(placement.isdisjoint(edits) for placement in placements)
            for edits in self.swaps(width)
        )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Add ``contaminated``, ``item_id``, ``n_leaked`` and ``leaks`` by matching benchmark ``(item_id, text)`` rows.

    Words are lowercased runs of letters and digits, or single characters in scripts without spaces. ``leaks`` holds the
    word spans covered by overlaps, ``n_leaked`` their total length, and ``item_id`` the smallest matching id. Null or
    empty text matches nothing. Items that are too short to check trigger a warning; ``unchecked_items`` lists them.
    Each row is evaluated on its own text, even if its id is null or duplicated.
    """
    packed, leaks = _find_leaks(docs, benchmark, config)
    leak_spans = spans.spans_or_empty("leaks")
    return unpack_rows(
        prefilter.left_join(packed, leaks, DOCUMENT_KEY),
        contaminated=F.col("leaks").isNotNull(),
        item_id=F.col("item_id"),
        n_leaked=spans.total_span_length(leak_spans),
        leaks=leak_spans,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag, leaving the rest unchanged."""
    return unpack_rows(
        prefilter.anti_join(*_find_leaks(docs, benchmark, config), DOCUMENT_KEY)
    )


def unchecked_items(
    benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``(item_id, text, n_words)`` for the items that are too short to check for contamination."""
    n_words = F.size(_tokenize(text_or_empty("text"))).alias("n_words")
    return benchmark.select("item_id", "text", n_words).filter(
        F.col("n_words") < config.shortest
    )


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the packed documents, and ``(doc_id, variant, item_id, leaks)`` for the contaminated ones."""
    packed = pack_documents(docs).withColumn(
        "doc_id", F.coalesce("doc_id", F.xxhash64("text"))
    )
    items = benchmark.select("item_id", text_or_empty("text").alias("text"))
    masks = _get_required_masks(items, config)
    with short_lived() as materialize_result:
        mask_applies = F.array_contains(
            _array_literal(masks.values(), "array<int>")[F.col("mask")], F.col("width")
        )
        test_seeds = _extract_seeds(items, list(masks), config).filter(mask_applies)
        # Items that share a template have identical seeds and contexts, so deduplicate to verify them only once.
        test_seeds = test_seeds.groupBy(
            "seed", F.col("around").alias("expected"), "width"
        )
        test_seeds = materialize(test_seeds.agg(F.min("item_id").alias("item_id")))
        train_seeds = _extract_seeds(packed.drop("row"), list(masks), config).drop(
            "mask", "width"
        )
        train_seeds = materialize(
            prefilter.bloom_filter_rows(
                train_seeds, test_seeds, ["seed"], _FILTER_SLOT_BITS
            )
        )

        hot_keys = materialize(
            test_seeds.groupBy("seed").count().filter(F.col("count") > MAX_SURROUNDINGS)
        )
        overlaps = _verify_seed_matches(
            train_seeds, lookup_join(test_seeds, hot_keys, "seed", "left_anti"), config
        )
        if not hot_keys.isEmpty():
            hot_test_seeds = materialize(
                lookup_join(test_seeds, hot_keys, "seed", "left_semi")
            )
            overlaps = overlaps.unionByName(
                _match_masked_windows(train_seeds, hot_test_seeds, config)
            )
        aggregations = [
            F.min("item_id").alias("item_id"),
            spans.merged(F.collect_set("leak")).alias("leaks"),
        ]
        return packed, materialize_result(
            overlaps.groupBy(*DOCUMENT_KEY).agg(*aggregations)
        )


def _get_required_masks(
    items: DataFrame, config: OverlapConfig
) -> dict[str, list[int]]:
    """Map each mask these items require to the widths it applies to. The corpus is hashed with these masks only."""
    n_items = dict(
        items.groupBy(F.least(F.size(_tokenize(F.col("text"))), F.lit(config.window)))
        .count()
        .collect()
    )
    if n_unchecked := sum(
        count for width, count in n_items.items() if 0 < width < config.shortest
    ):
        warnings.warn(
            f"{n_unchecked} benchmark items have under {config.shortest} words; see unchecked_items"
        )
    widths_by_mask = {}
    for width in sorted(
        n_items.keys() & config.masks_by_width.keys() | {config.window}
    ):
        for mask in config.masks_by_width[width]:
            widths_by_mask.setdefault(mask, []).append(width)
    return widths_by_mask


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_TOKEN_PATTERN), 0)


def _array_literal(values: Iterable, element_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def _extract_seeds(
    texts: DataFrame, masks: list[str], config: OverlapConfig
) -> DataFrame:
    """Return one row per ``position`` and ``mask`` that fits, with its ``seed`` and hashed context in ``around``.

    The context starts ``margin`` words before the seed and is null outside the text. ``width`` is the window length,
    or the text length if that is shorter.
    """
    id_cols = [name for name in texts.columns if name != "text"]
    margin = config.margin
    tokens = F.transform(_tokenize(F.col("text")), lambda token: F.xxhash64(token))
    padded = texts.select(
        *id_cols,
        F.concat(F.array_repeat(F.lit(None).cast("bigint"), margin), tokens).alias(
            "words"
        ),
    )
    words = F.col("words")
    position = F.col("position")
    length = F.size(words) - margin

    def hash_seed(mask_idx: int, mask: str) -> Column:
        seed_words = [
            words[position + margin + offset] for offset in _get_mask_offsets(mask)
        ]
        return F.when(
            position + len(mask) <= length, F.xxhash64(F.lit(mask_idx), *seed_words)
        )

    positions = padded.select(
        "*", F.explode(F.sequence(F.lit(0), length)).alias("position")
    )
    return positions.select(
        *id_cols,
        position,
        F.posexplode(
            F.array(*[hash_seed(*indexed_mask) for indexed_mask in enumerate(masks)])
        ).alias("mask", "seed"),
        F.slice(words, position + 1, margin + config.window).alias("around"),
        F.least(length, F.lit(config.window)).alias("width"),
    ).filter(F.col("seed").isNotNull())


def _verify_seed_matches(
    train_seeds: DataFrame, test_seeds: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Join on seed and compare contexts, returning ``(doc_id, variant, item_id, leak)`` for each overlap."""
    hits = lookup_join(train_seeds, test_seeds, "seed")
    return hits.select(
        *DOCUMENT_KEY, "item_id", F.explode(_overlap_around_hit(config)).alias("leak")
    )


def _match_masked_windows(
    train_seeds: DataFrame, test_seeds: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Find overlaps around hot seeds. Each masked window joins to at most one row, however many items contain it."""
    width = F.col("width")
    shift = F.col("shift")
    start = F.col("start")
    edit_positions = _array_literal(
        map(config.swaps, range(config.window + 1)), "array<array<int>>"
    )[width]

    def explode_windows(df: DataFrame, context_col: str) -> DataFrame:
        shifted = df.withColumn(
            "shift", F.explode(F.sequence(F.lit(0), F.lit(config.margin)))
        )
        windows = shifted.withColumn("window", F.slice(context_col, shift + 1, width))
        return windows.filter(F.size(F.array_compact("window")) == width)

    def hash_masked_window(ignored: Column) -> Column:
        return F.xxhash64(
            width,
            ignored,
            F.filter("window", lambda _, offset: ~F.array_contains(ignored, offset)),
        )

    join_key = F.explode(F.transform(edit_positions, hash_masked_window)).alias("key")
    test_df = (
        explode_windows(test_seeds, "expected")
        .groupBy("width", "window")
        .agg(F.min("item_id").alias("item_id"))
    )
    test_df = materialize(
        test_df.select(join_key, "item_id")
        .groupBy("key")
        .agg(F.min("item_id").alias("item_id"))
    )
    train_df = explode_windows(
        lookup_join(train_seeds, test_seeds.select("seed", "width").distinct(), "seed"),
        "around",
    )
    train_df = train_df.withColumn("start", F.col("position") - config.margin + shift)
    train_df = materialize(
        train_df.select(*DOCUMENT_KEY, "start", "width", "window").distinct()
    )
    keyed_df = train_df.select(
        *DOCUMENT_KEY, spans.span(start, start + width).alias("leak"), join_key
    )
    return lookup_join(
        prefilter.bloom_filter_rows(keyed_df, test_df, ["key"]), test_df, "key"
    ).drop("key")


def _overlap_around_hit(config: OverlapConfig) -> Column:
    """Return the document span covered by the matching windows around a hit, as a one-element array or null."""
    width = F.col("width")
    max_substitutions = F.floor(width * config.substitutions / config.window)

    def find_matching_shifts(mismatches: Column) -> Column:
        # A window that extends beyond either text includes a null or runs past the end of the array.
        def is_match(shift: Column) -> Column:
            substitutions = F.aggregate(
                F.slice(mismatches, shift + 1, width), F.lit(0), lambda acc, x: acc + x
            )
            return (shift + width <= F.size(mismatches)) & (
                substitutions <= max_substitutions
            )

        return F.filter(F.lit(list(range(config.margin + 1))), is_match)

    def to_covering_span(shifts: Column) -> Column:
        start = F.col("position") - config.margin
        return F.when(
            F.size(shifts) > 0,
            F.array(spans.span(start + shifts[0], start + F.array_max(shifts) + width)),
        )

    mismatches = F.zip_with(
        "around", "expected", lambda word, expected: (word != expected).cast("int")
    )
    return evaluate_once(
        evaluate_once(mismatches, find_matching_shifts), to_covering_span
    )
