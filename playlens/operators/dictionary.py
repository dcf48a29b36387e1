"""Word lookups against a dictionary table of any size, shuffling as few text rows as possible.

Lookups have two tiers. A bounded number of words is inlined as a map literal: the whole dictionary if it fits,
otherwise the most frequent words in the texts. All other words are joined to the table as narrow rows of key, position
and word. None of them can be a hot key, because each is less frequent than every word in the map.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from playlens.functions.arrays import null_to_empty_array
from playlens.operators import prefilter
from playlens.sources.scratch import materialize

# These limits bound the size of the map literal in the query plan. Larger entries are looked up by join.
MAX_MAP_WORDS = 2**15
_MAX_ENTRY_BYTES = 512

_WORDS_PER_BUCKET = 4


class Dictionary:
    """A ``(word, value)`` lookup table with unique words. Results are the same whichever tier a word falls in."""

    def __init__(self, entries: DataFrame):
        self.entries = entries.select("word", "value").dropna()
        self._value_type = entries.schema["value"].dataType.simpleString()

    def fits_the_map(self) -> bool:
        """Return whether lookups can skip the join. If not, they scan their input several times."""
        return self._whole is not None

    def look_up(
        self, df: DataFrame, keys: Sequence[str], words: Column, output_col: str
    ) -> DataFrame:
        """Add the array ``output_col`` with the value of each of ``words``, or null. ``keys`` must identify a row."""
        if self._whole:
            return df.withColumn(output_col, F.transform(words, self._whole.get))

        frequent, rare = self._tiers(df.select(F.explode(words).alias("word")))
        values = F.transform(words, frequent.get)
        if rare.isEmpty():
            return df.withColumn(output_col, values)
        positions = df.select(*keys, F.posexplode(words).alias("place", "word")).filter(
            ~frequent.has(F.col("word"))
        )
        sorted_values = F.sort_array(F.collect_set(F.struct("place", "value"))).alias(
            "_rare"
        )
        rare_matches = materialize(
            positions.join(rare, "word").groupBy(*keys).agg(sorted_values)
        )
        merged_values = F.zip_with(
            values, self._at_their_places(F.col("_rare")), lambda x, y: F.coalesce(x, y)
        )
        return prefilter.left_join(df, rare_matches, keys).select(
            *df.columns, merged_values.alias(output_col)
        )

    @cached_property
    def _whole(self) -> _WordMap | None:
        hashed_entries = (
            self.entries.select(F.hash("word"), _as_map_entry())
            .limit(MAX_MAP_WORDS + 1)
            .collect()
        )
        fits = len(hashed_entries) <= MAX_MAP_WORDS and all(
            entry for _, entry in hashed_entries
        )
        return _WordMap(hashed_entries, self._value_type) if fits else None

    def _tiers(self, occurrences: DataFrame) -> tuple[_WordMap, DataFrame]:
        """Return a map of the most frequent words, even those with no value, and entries for the other words used."""
        counts = materialize(
            occurrences.groupBy("word").count().join(self.entries, "word", "left")
        )
        top_words = (
            counts.filter(_as_map_entry().isNotNull())
            .orderBy(F.desc("count"), "word")
            .limit(MAX_MAP_WORDS)
        )
        frequent = _WordMap(
            top_words.select(F.hash("word"), _as_map_entry()).collect(),
            self._value_type,
        )
        return frequent, materialize(
            counts.drop("count").dropna().filter(~frequent.has(F.col("word")))
        )

    def _at_their_places(self, matches: Column) -> Column:
        """Expand a sorted array of ``(place, value)`` into a dense array, filling missing positions with nulls."""

        def pad_with_nulls(item: Column, index: Column) -> Column:
            gap = item["place"] - F.coalesce(
                F.get(matches, index - 1)["place"] + 1, F.lit(0)
            )
            return F.concat(
                F.array_repeat(F.lit(None).cast(self._value_type), gap),
                F.array(item["value"]),
            )

        return null_to_empty_array(F.flatten(F.transform(matches, pad_with_nulls)))


class _WordMap:
    """A word map inlined in the query plan. Spark scans maps linearly, so words are hashed into many small maps."""

    def __init__(self, hashed_entries: list[Row], value_type: str):
        buckets = [[] for _ in range(len(hashed_entries) // _WORDS_PER_BUCKET + 1)]
        for word_hash, entry in sorted(hashed_entries):
            buckets[word_hash % len(buckets)].append(entry[1:-1])
        buckets_json = ",".join("{" + ",".join(bucket) + "}" for bucket in buckets)
        self._buckets = F.from_json(
            F.lit(f"[{buckets_json}]"), f"array<map<string, {value_type}>>"
        )
        self._count = F.lit(len(buckets))

    def get(self, word: Column) -> Column:
        return F.try_element_at(self._bucket(word), word)

    def has(self, word: Column) -> Column:
        return F.array_contains(F.map_keys(self._bucket(word)), word)

    def _bucket(self, word: Column) -> Column:
        return F.get(self._buckets, F.pmod(F.hash(word), self._count))


def _as_map_entry() -> Column:
    """Serialize a row as a JSON object, or null if it exceeds ``_MAX_ENTRY_BYTES``."""
    entry = F.to_json(F.create_map("word", "value"))
    return F.when(F.octet_length(entry) <= _MAX_ENTRY_BYTES, entry)
