"""Prepare a training corpus: filter by quality, deduplicate, decontaminate against benchmarks, and mix the sources.

    spark-submit --py-files playlens.zip corpus_pipeline.py TABLES OUT

``TABLES`` is a directory containing the Parquet tables ``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from playlens.llm import jobs
from playlens.session import build_session
from playlens.sources.scratch import short_lived
from playlens.sources.tables import Tables

STAGES = [
    ("quality_classifier", jobs.drop_low_quality),
    ("line_dedup", jobs.drop_repeated_lines),
    ("jaccard_near_dedup", jobs.drop_near_duplicates),
    ("decontamination", jobs.drop_benchmark_leaks),
    ("source_mixing", jobs.mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the training mix.

    Each stage's output is checkpointed as Parquet under ``spark.checkpoint.dir``, so losing an executor does not
    recompute earlier stages. Each checkpoint is deleted as soon as the next one is complete.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if num_stages == 0:
            return Tables(spark, sf_dir).read("documents")
        _, stage = STAGES[num_stages - 1]
        with short_lived() as checkpoint:
            return checkpoint(stage(spark, run_stages(num_stages - 1), sf_dir))

    return run_stages(len(STAGES))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Prepare a training corpus.")
    parser.add_argument("tables", help="the folder of input tables")
    parser.add_argument("out", help="a new folder for the training mix")
    given = parser.parse_args()
    run(build_session(), given.tables).write.parquet(given.out)
