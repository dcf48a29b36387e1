"""Materialize intermediate results on shared storage so they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from playlens.sources import files

_scoped_temp_folders: ContextVar[list[files.TemporaryFolder]] = ContextVar(
    "made_in_scope"
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can read and write"
            )
        shared_dir = tempfile.mkdtemp(prefix="playlens-")
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_folder_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory for files that should outlive the application."""
    return files.join(
        get_shared_folder(spark), f"playlens-{purpose}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once by writing it to a temporary Parquet table and reading it back.

    This truncates the lineage like a checkpoint, but also allows downstream column pruning and gives the
    optimizer accurate size statistics.
    """
    return _store(df, _scoped_temp_folders.get([]))


@contextmanager
def short_lived() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables materialized inside the block on exit.

    Yields a function that materializes a DataFrame in the enclosing scope, for results that must outlive the block.
    """
    outer_scope = _scoped_temp_folders.get([])
    inner_scope = []
    token = _scoped_temp_folders.set(inner_scope)
    try:
        yield lambda df: _store(df, outer_scope)
    finally:
        _scoped_temp_folders.reset(token)
        for temp_dir in inner_scope:
            temp_dir.remove()


def _store(df: DataFrame, scope: list[files.TemporaryFolder]) -> DataFrame:
    spark = df.sparkSession
    temp_dir = files.TemporaryFolder(spark, get_shared_folder(spark))
    scope.append(temp_dir)
    path = files.join(temp_dir.path, "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
