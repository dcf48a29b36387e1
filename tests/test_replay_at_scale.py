"""Tests for replaying a table whose decoded size far exceeds its size on disk."""

from pyspark.sql import functions as F

from playlens.sources.tables import Tables
from playlens.streaming import arrivals
from tests.support import write_table


def test_replay_files_are_split_by_decoded_size(spark, tmp_path, out_dir, monkeypatch):
    monkeypatch.setattr(arrivals, "_REPLAY_FILE_BYTES", 100_000)
    rows = [
        dict(id=1, item_name="Game " * 40, playtime_forever=1, user_id="player")
    ] * 5000
    data = Tables(spark, write_table(tmp_path, "user_items", rows))
    source = arrivals.replay_table(data, Tables(spark, out_dir), "user_items")
    row_counts = [
        n
        for _, n in spark.read.parquet(source.folder)
        .groupBy(F.input_file_name())
        .count()
        .collect()
    ]
    assert sum(row_counts) == len(rows)
    assert max(row_counts) * len(rows[0]["item_name"]) <= 100_000
    assert len(row_counts) == arrivals.REPLAY_BATCHES * source.files_per_batch
