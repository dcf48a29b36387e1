"""Translate text through an external service that is rate limited and may fail."""

from __future__ import annotations

import logging
import threading
import time
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from playlens.functions.text import hash_columns
from playlens.operators.joins import lookup_join
from playlens.plans.language import Translator
from playlens.sources.scratch import materialize

# Takes a text and its language code, and returns the text in English.
Client = Callable[[str, str], str]

_log = logging.getLogger(__name__)


def make_service_translator(
    client_factory: Callable[[], Client],
    requests_per_second: float,
    connections: int = 8,
    timeout_seconds: float = 10.0,
) -> Translator:
    """Build a translator that calls a service from ``connections`` tasks, each with its own client.

    The rate limit is split evenly across tasks. Texts are deduplicated before sending, and responses are materialized
    so that downstream steps never call the service again. Errors and timeouts produce a null translation.
    """
    request_interval = connections / requests_per_second

    def call_service(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = client_factory()
        last_request_time = time.monotonic()
        for batch in batches:
            translations = []
            for text, lang in zip(
                batch["review"].to_pylist(), batch["lang"].to_pylist()
            ):
                time.sleep(
                    max(0.0, last_request_time + request_interval - time.monotonic())
                )
                last_request_time = time.monotonic()
                translations.append(
                    _translate_with_timeout(timeout_seconds, client, text, lang)
                )
            yield pa.record_batch(
                {
                    "content": batch["content"],
                    "text": pa.array(translations, pa.string()),
                }
            )

    def translate(reviews: DataFrame) -> DataFrame:
        keyed = materialize(
            reviews.withColumn("content", hash_columns("lang", "review"))
        )
        deduplicated = keyed.select("content", "lang", "review").dropDuplicates(
            ["content"]
        )
        responses = deduplicated.repartition(connections).mapInArrow(
            call_service, "content binary, text string"
        )
        return lookup_join(
            keyed.select("review_id", "content"), materialize(responses), "content"
        ).drop("content")

    return translate


def _translate_with_timeout(
    timeout_seconds: float, client: Client, text: str, lang: str
) -> str | None:
    responses = []

    def send_request() -> None:
        try:
            responses.append(client(text, lang))
        except Exception as error:
            _log.warning("A translation from %s failed: %r", lang, error)

    # Use a daemon thread so that a hung request can be abandoned without keeping the task alive.
    thread = threading.Thread(target=send_request, daemon=True)
    thread.start()
    thread.join(timeout_seconds)
    return next((response for response in responses if isinstance(response, str)), None)
