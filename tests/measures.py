"""Test helpers for measuring a job's shuffle volume."""

from playlens.sources import scratch
from tests.support import count_shuffled_rows


def track_shuffled_rows(monkeypatch, column):
    """Return a list that records the number of shuffled rows containing ``column`` for each later materialization."""
    counts, original_store = [], scratch._store

    def count_and_store(df, scope):
        df.collect()
        counts.append(count_shuffled_rows(df, column))
        return original_store(df, scope)

    monkeypatch.setattr(scratch, "_store", count_and_store)
    return counts
