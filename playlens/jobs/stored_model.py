"""Manage a release's single collaborative filtering model, shared by training, fold-in and serving."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from playlens.concurrency import run_concurrently
from playlens.jobs import inputs
from playlens.models import embeddings
from playlens.operators.factorization import Training
from playlens.operators.joins import lookup_join
from playlens.sources.releases import DraftRelease, Release
from playlens.sources.scratch import materialize
from playlens.sources.tables import Tables


class ModelMetadata(NamedTuple):
    """Model metadata stored with a release.

    The item vectors were trained on the reviews that arrived before ``cutoff``, if arrival times were recorded.
    ``sources`` is the fingerprint of the files whose reviews the model covers, some via fold-in if ``is_folded``.
    """

    training: Training = Training()
    cutoff: str | None = None
    sources: str | None = None
    is_folded: bool = False

    @classmethod
    def of(cls, release: Release) -> ModelMetadata | None:
        """Return the release's model metadata, or None if it has no model."""
        if "item_vectors" not in release.versions:
            return None
        meta = cls(**release.notes.get("model", {}))
        return meta._replace(training=Training(*meta.training))


def is_current(
    release: Release, sources: str, training: Training, allow_folded: bool = True
) -> bool:
    """Return whether the release has a model matching the source fingerprint and training settings."""
    meta = ModelMetadata.of(release)
    return (
        bool(meta)
        and (meta.sources, meta.training) == (sources, training)
        and (allow_folded or not meta.is_folded)
    )


def stage_trained_model(
    data: Tables, draft: DraftRelease, sources: str, training: Training
) -> None:
    """Train on all positive pairs in ``data``, and stage the model and its game titles in a draft release."""
    pairs, cutoff = run_concurrently(
        data.spark,
        lambda: materialize_positive_pairs(data),
        lambda: inputs.get_arrival_watermark(data),
    )
    run_concurrently(
        data.spark,
        lambda: embeddings.train(pairs, draft, training),
        lambda: draft.replace("item_titles", pairs.select("item_id", "title").distinct),
    )
    draft.notes["model"] = ModelMetadata(training, cutoff, sources)._asdict()


def resolve_cutoff(data: Tables, release: Release, requested: str | None) -> str:
    """Return the model's stored cutoff, or else ``requested``. If both are set, they must split reviews identically."""
    stored = ModelMetadata.of(release).cutoff
    if not stored and not requested:
        raise ValueError(
            f"The model in {release.root} does not say up to when it was trained, so name its cut-off"
        )
    if stored and requested and stored != requested:
        mismatches = data.read("reviews").filter(
            inputs.arrived_since(stored) != inputs.arrived_since(requested)
        )
        if not mismatches.isEmpty():
            raise ValueError(
                f"The cut-off {requested} contradicts that of the model in {release.root}, which is {stored}"
            )
    return stored or requested


def get_fold_in_pairs(data: Tables, cutoff: str) -> DataFrame:
    """Return all positive pairs for users with a new pair since the cutoff. ``is_later`` flags the new pairs."""
    arrivals = data.read("reviews").select(
        "review_id", inputs.arrived_since(cutoff).alias("is_later")
    )
    pairs = materialize(
        inputs.read_positive_pairs(data).drop("candidate").join(arrivals, "review_id")
    )
    active_users = pairs.filter("is_later").select("user_id").distinct()
    return materialize(lookup_join(pairs, active_users, "user_id", "left_semi"))


def stage_fold_in(pairs: DataFrame, draft: DraftRelease, sources: str) -> DataFrame:
    """Fold the pairs from ``get_fold_in_pairs`` into the draft's model, and return those users' new vectors."""
    meta = ModelMetadata.of(draft.release)
    titles = draft.read("item_titles")
    new_titles = (
        pairs.select("item_id", "title").distinct().join(titles, "item_id", "left_anti")
    )
    user_vectors, _ = run_concurrently(
        pairs.sparkSession,
        lambda: embeddings.fold_in(pairs, draft, meta.training),
        lambda: draft.append("item_titles", lambda: new_titles),
    )
    draft.notes["model"] = meta._replace(
        sources=sources, is_folded=meta.is_folded or sources != meta.sources
    )._asdict()
    return user_vectors


def materialize_positive_pairs(data: Tables) -> DataFrame:
    """Materialize the positive pairs so that they are computed only once."""
    return materialize(inputs.read_positive_pairs(data).drop("candidate"))
