"""Jobs that publish, refresh and serve a single release containing the tables for all seven API endpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlens import questions
from playlens.concurrency import map_concurrently, run_concurrently
from playlens.jobs import inputs, similar_games, stored_model
from playlens.jobs.answers import stage_answers
from playlens.jobs.inputs import DEFAULT_TRAINING_CUTOFF, PointInTimeTables
from playlens.jobs.stored_model import ModelMetadata
from playlens.operators.factorization import Training
from playlens.plans.answers import ANSWER_SPECS
from playlens.sources.scratch import short_lived
from playlens.sources.tables import Tables

_SOURCE_TABLES = (
    "user_items",
    "games",
    "reviews",
    "store_pages",
    "stop_words",
    "interactions",
)

# Metadata key for the release number of the last full build, as opposed to a refresh.
_LAST_BUILT = "last_built"


def serve_request_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    training: Training = Training(),
) -> DataFrame:
    """Publish the answer tables and both recommenders as one release, then answer every logged request from it.

    The build is skipped if the inputs and settings are unchanged, and training is skipped if the model already
    covers all reviews. An interrupted publish leaves the previous release intact.
    """
    data = Tables(spark, data_dir)
    out = Tables.for_output(spark, out_dir)
    publish_release(data, out, training)
    return answer_request_log(spark, data_dir, release_dir=out.root)


def answer_request_log(
    spark: SparkSession, data_dir: str, *, release_dir: str
) -> DataFrame:
    """Answer logged requests for all seven endpoints using only a published release, without training."""
    return questions.answer_log(
        release_dir, Tables(spark, data_dir).read("api_requests")
    )


def refresh_release(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: str = DEFAULT_TRAINING_CUTOFF,
    training: Training = Training(),
) -> DataFrame:
    """Refresh a release with new reviews, and replay the request log against the original and refreshed versions.

    If ``out_dir`` has no release, one is first published from the reviews that arrived before ``cutoff``, reusing
    the existing model or training one if there is none. Responses come from the refreshed release, and
    ``found_before`` flags the requests that the original could answer.
    """
    data = Tables(spark, data_dir)
    out = Tables.for_output(spark, out_dir)
    if _LAST_BUILT not in out.release.notes:
        if has_model := ModelMetadata.of(out.release) is not None:
            cutoff = stored_model.resolve_cutoff(data, out.release, cutoff)
        publish_release(
            PointInTimeTables(data, cutoff), out, training, keep_model=has_model
        )
    _refresh_release(data, out, cutoff)
    versions = [out.release.notes[_LAST_BUILT], out.release.number]
    log = data.read("api_requests")
    before, after = map_concurrently(
        spark, lambda version: questions.answer_log(out.root, log, version), versions
    )
    comparison = after.join(
        before.select("request_id", "found").toDF("request_id", "found_before"),
        "request_id",
    )
    return comparison.select(
        "request_id",
        "endpoint",
        "found_before",
        "found",
        "subject",
        "entries",
        "user_titles",
    )


def refresh_stored_release(
    spark: SparkSession, data_dir: str, *, release_dir: str, cutoff: str | None = None
) -> DataFrame:
    """Refresh a published release with the reviews that arrived since training, and return its table versions.

    Answer tables are recomputed, newly reviewed games are added to the similar games using the stored term weights,
    and users with new reviews are folded into the stored model. Nothing is retrained or refitted. The refresh is
    atomic for readers. If provided, ``cutoff`` must be consistent with the cutoff of the release's model.
    """
    out = Tables(spark, release_dir)
    _refresh_release(Tables(spark, data_dir), out, cutoff)
    return spark.createDataFrame(
        sorted(out.release.versions.items()), "name string, version int"
    )


@short_lived()
def publish_release(
    data: Tables, out: Tables, training: Training = Training(), keep_model: bool = False
) -> None:
    """Publish a release from ``data`` to ``out``, reusing its model if it is current or ``keep_model`` is set."""
    fingerprint = f"{_fingerprint_sources(data)} {training}"
    sources = inputs.interactions_fingerprint(data)
    reuse_model = keep_model or stored_model.is_current(out.release, sources, training)
    if reuse_model and out.release.is_built_from(
        fingerprint, *ANSWER_SPECS, *similar_games.RELEASED_TABLES
    ):
        return
    with out.publishing(fingerprint) as draft:
        tasks = [
            lambda: similar_games.stage_fitted_model(data, draft),
            lambda: stage_answers(draft, data.read),
        ]
        if not reuse_model:
            tasks.append(
                lambda: stored_model.stage_trained_model(data, draft, sources, training)
            )
        run_concurrently(data.spark, *tasks)
        draft.notes[_LAST_BUILT] = out.release.number + 1


@short_lived()
def _refresh_release(data: Tables, out: Tables, cutoff: str | None) -> None:
    out.release.require(*questions.RELEASED_TABLES, *similar_games.RELEASED_TABLES)
    cutoff = stored_model.resolve_cutoff(data, out.release, cutoff)
    fingerprint = f"{_fingerprint_sources(data)} since {cutoff}"
    if out.release.is_built_from(
        fingerprint, *ANSWER_SPECS, "similar_items", "user_vectors"
    ):
        return

    def fold_in() -> None:
        pairs = stored_model.get_fold_in_pairs(data, cutoff)
        stored_model.stage_fold_in(pairs, draft, inputs.interactions_fingerprint(data))

    with out.publishing(fingerprint) as draft:
        tasks = [
            fold_in,
            lambda: similar_games.stage_new_items(data, draft),
            lambda: stage_answers(draft, data.read),
        ]
        run_concurrently(data.spark, *tasks)


def _fingerprint_sources(data: Tables) -> str:
    return data.fingerprint(*filter(data.has, _SOURCE_TABLES))
