"""Per-operator reports over a directory of corpus tables, and pipeline steps that prepare a corpus for training."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.llm import (
    chat,
    clustering,
    decontamination,
    embeddings,
    jaccard,
    lines,
    mixing,
    quality,
    spelling,
    substrings,
    token_store,
    tokens,
    urls,
)
from playlens.llm.reply_trees import as_reply_chains
from playlens.llm.rows import text_or_empty
from playlens.sources import files, scratch
from playlens.sources.tables import Tables

URL_RULES = (
    (urls.ALLOW, "com", "/"),
    (urls.BLOCK, "example.com", "/en/"),
    (urls.ALLOW, "www.example.com", "/en/"),
    (urls.BLOCK, "net", "/es/"),
    (urls.BLOCK, "net", "/fr/"),
)

TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512

STORE_TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2

MIN_VARIANT_LENGTH = 6

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_COPIES = 2


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return jaccard.jaccard_components(
        _texts(spark, data_dir), shingle_words=3, threshold=0.9
    )


def shingle_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's near duplicates (Jaccard similarity of at least 0.8 on five-word shingles)."""
    return jaccard.jaccard_join(_texts(spark, data_dir), shingle_words=5, threshold=0.8)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the longest rule in ``URL_RULES`` that matches its URL."""
    pages = Tables(spark, data_dir).read("pages").select("page_id", "url")
    return urls.apply_url_rules(pages, urls.create_rule_table(spark, URL_RULES)).drop(
        "url"
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text with a loss mask."""
    return chat.format_reply_trees(
        as_reply_chains(Tables(spark, data_dir).read("conversations"))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words covered by a 13-gram from an earlier document, and hash the remaining text."""
    deduped = substrings.remove_repeated_passages(
        _texts(spark, data_dir), window=13, keep_layout=False
    )
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(text_or_empty("text"), 256).alias("kept_sha256"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens. By default, the tokenizer is loaded from ``$TOKENIZER_DIR``."""
    path = tokenizer_path or _default_tokenizer_path(TOKENIZER_FILE)
    return tokens.count_tokens(_texts(spark, data_dir), path).select(
        "doc_id",
        F.octet_length(text_or_empty("text")).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with previously seen three-line spans removed."""
    return lines.remove_repeated_lines(_texts(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix."""
    mix_plan = _plan_mix(
        Tables(spark, data_dir).read("documents").select("doc_id", "text", "source"),
        with_text=False,
    )
    sampled_words = F.col("copies") * F.col("size")
    return mix_plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with a cosine similarity of at least 0.95, and mark the first of each group as kept."""
    return embeddings.near_duplicate_vectors(_vectors(spark, data_dir), 0.95)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag the documents held out from training."""
    scored = _train_quality_model(
        spark, _texts(spark, data_dir), data_dir
    ).corpus_scores()
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share a 13-gram with a benchmark item, allowing up to two swapped words."""
    benchmark = Tables(spark, data_dir).read("benchmark")
    return decontamination.flag_contamination(_texts(spark, data_dir), benchmark).drop(
        "text"
    )


def unchecked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the benchmark items that are too short to check for contamination."""
    return decontamination.unchecked_items(Tables(spark, data_dir).read("benchmark"))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word with at least six letters and five occurrences to a far more frequent word at edit distance 1."""
    words = spelling.extract_word_occurrences(
        _texts(spark, data_dir), MIN_VARIANT_LENGTH
    )
    return spelling.group_variants(words, MIN_VARIANT_LENGTH)


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding to one of 40 clusters, and report cluster inertia, total inertia and a centroid hash."""
    result = clustering.cluster_vectors(
        _vectors(spark, data_dir), dimensions=64, k=40, rounds=5, seed=2
    )
    clusters = scratch.materialize(result.clusters())
    cluster_stats = clusters.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        clusters.agg(clustering.exact_sum("inertia")).scalar().alias("inertia"),
        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"),
    )
    joined = result.assignments.join(F.broadcast(cluster_stats), "cluster")
    return joined.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, then read it back and report each document's offset, length and checksum.

    By default, the store is a new directory on shared storage and the tokenizer is loaded from ``$TOKENIZER_DIR``.
    """
    path = tokenizer_path or _default_tokenizer_path(STORE_TOKENIZER_FILE)
    output_dir = store_dir or scratch.new_folder_path(spark, "tokens")
    store = token_store.write_token_store(
        _texts(spark, data_dir), path, output_dir, END_ID
    )
    n_tokens = (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens")
    return store.read(as_bytes=True).select(
        "doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32")
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents accepted by a classifier trained on the ``labels`` table, with all columns unchanged.

    Each row is scored on its full text only, so duplicate rows are kept or dropped together, as are texts with tied
    scores. Null text is treated as empty. If there are no documents or no usable labels, nothing is dropped.
    """
    return _train_quality_model(spark, docs, data_dir).accepted_of_corpus(docs)


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove repeated line spans and recompute ``n_chars``. Documents that lose all their text are dropped.

    Null and empty texts are kept, as is the full text of rows with a null id. Duplicate rows get the same edits and
    are not deduplicated. Long texts are not truncated, other columns are unchanged, and empty input gives empty output.
    """
    return lines.drop_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents whose five-word shingles have a Jaccard similarity of at least 0.8.

    Each group keeps its smallest id, so duplicate rows are kept or dropped together. Rows with null or blank text or a
    null id are kept. Long texts are not truncated, all columns are unchanged, and empty input gives empty output.
    """
    return jaccard.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table, leaving all columns unchanged.

    Each row is checked on its full text only, even if its id is null or duplicated. Null and empty texts are kept, and
    an empty benchmark drops nothing.
    """
    return decontamination.drop_contaminated(
        docs, Tables(spark, data_dir).read("benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Build the training mix, with one row per sampled copy of a document.

    Adds or overwrites ``size``, ``source_size``, ``target``, ``copies`` and ``copy``; other columns are unchanged.
    Texts with no words are never sampled, long texts are never truncated, and duplicate rows are sampled together.
    A null source is treated as a separate source. Empty input gives empty output.
    """
    return mixing.repeat_copies(_plan_mix(docs))


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).read("documents").select("doc_id", "text")


def _vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(Tables(spark, data_dir).locate("embeddings"))


def _default_tokenizer_path(filename: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise FileNotFoundError(
            f"Give a tokenizer_path, or set TOKENIZER_DIR to the folder that holds {filename}"
        )
    return files.join(os.environ["TOKENIZER_DIR"], filename)


def _is_held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def _train_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> quality.QualityModel:
    return quality.fit_quality_model(
        docs, Tables(spark, data_dir).read("labels").filter(~_is_held_out())
    )


def _plan_mix(docs: DataFrame, with_text: bool = True) -> DataFrame:
    return mixing.plan_mix(
        docs, SOURCE_WEIGHTS, MIX_BUDGET, MAX_COPIES, with_text=with_text
    )
