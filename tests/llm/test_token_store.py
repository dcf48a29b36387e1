"""Tests for token store round trips against the tokenizer library and file compatibility with external tools."""

import io
import json
import os
import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playlens.llm import jobs, token_ids
from playlens.llm.token_ids import Encoder
from playlens.llm.token_store import TokenStore, write_token_store
from tests import support
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_clashing_columns,
)
from tests.support import assert_same_rows, read_table, records, collect_sorted_tuples

WORDWISE = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"

# Fragments that get special handling from normalizers, pre-tokenizers and added tokens.
EDGE_CASE_CHARS = [
    *" \t\n\r\v\f\x1c\x85\xa0\u2003\0'sSaeΣİß9.<|>\u0301\u0308\u1100\u1161😀"
]
EDGE_CASE_CHARS += [
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "'ll",
    " Word",
    " ÉCOLE",
    " ×",
    "?! ",
    ", ",
    ")",
    "J\u030c",
]


def get_tokenizer_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def reference_token_ids(name, texts, end_id=None):
    encodings = Tokenizer.from_file(get_tokenizer_path(name)).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [
        encoding.ids + ([] if end_id is None else [end_id]) for encoding in encodings
    ]


@pytest.fixture(scope="module")
def sample_store(spark, medium_dir, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("sample") / "a store"
    return store_dir, records(jobs.stored_token_ids(spark, medium_dir, str(store_dir)))


@pytest.mark.parametrize(
    "remembered_bytes", [200, 2**20], ids=["full_memory", "roomy_memory"]
)
def test_per_word_encoding_matches_full_text_encoding(monkeypatch, remembered_bytes):
    monkeypatch.setattr(token_ids, "REMEMBERED_BYTES", remembered_bytes)
    encoder = Encoder(Path(get_tokenizer_path(WORDWISE)).read_bytes())
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORDWISE))
    assert (
        encoder.is_wordwise
        and not Encoder(Path(get_tokenizer_path(BYTE_LEVEL)).read_bytes()).is_wordwise
    )

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_CHARS)).map("".join) | st.text(),
            min_size=1,
        )
    )
    def assert_encodings_match(texts):
        ids, end_offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        actual = [doc_tokens.tolist() for doc_tokens in np.split(ids, end_offsets[:-1])]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_encodings_match()


@pytest.mark.parametrize(
    "name, end_id, id_bytes",
    [(WORDWISE, 2, 2), (BYTE_LEVEL, 70_000, 4), (WORDWISE, None, 2)],
)
def test_edge_case_documents_round_trip_in_doc_id_order(
    spark, out_dir, name, end_id, id_bytes
):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "".join(EDGE_CASE_CHARS),
        " ".join(generate_words(rng, 60_000)),
        *(" ".join(generate_words(rng, 40)) for _ in range(200)),
    ]
    rows = [
        *zip(sorted(rng.sample(range(-500, 10**12), len(texts))), texts),
        (2**62, "twice"),
        (2**62, "twice"),
    ]
    rows += [(None, "no id")]
    docs_df = with_clashing_columns(
        documents(spark, rng.sample(rows, len(rows))), "ids", "shard", "offset"
    )
    with support.settings(spark, {"spark.sql.files.maxPartitionBytes": "150000"}):
        store = write_token_store(docs_df, get_tokenizer_path(name), out_dir, end_id)

    expected_ids = reference_token_ids(name, [text for _, text in rows], end_id)
    offsets = accumulate(map(len, expected_ids), initial=0)
    assert_same_rows(
        store.read(),
        [
            dict(doc_id=row[0], start=offset, ids=ids)
            for row, offset, ids in zip(rows, offsets, expected_ids)
        ],
    )
    assert store.manifest[:4] == (
        id_bytes,
        end_id,
        len(rows),
        sum(map(len, expected_ids)),
    )
    assert len(list(Path(out_dir).glob("shard-*.zst"))) > 3


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None)], [(1, "b"), (1, "a")]],
    ids=["none", "no_text", "one_id_twice"],
)
def test_writes_store_with_too_few_documents_to_train_dictionary(spark, out_dir, rows):
    store = write_token_store(
        documents(spark, rows), get_tokenizer_path(WORDWISE), out_dir, end_id=2
    )
    expected = reference_token_ids(WORDWISE, [text for _, text in rows], 2)
    assert [
        ids for (ids,) in collect_sorted_tuples(store.read().select("ids"))
    ] == sorted(expected)
    with pytest.raises(FileExistsError, match="new folder"):
        write_token_store(documents(spark, rows), get_tokenizer_path(WORDWISE), out_dir)


def test_duplicate_rows_do_not_skew_shards_and_point_lookup_uses_one_task(
    spark, out_dir
):
    doc_ids = [7 if i % 2 else i for i in range(2400)]
    docs_df = documents(
        spark, [(doc_id, f"text {doc_id:04d}") for doc_id in doc_ids]
    ).repartition(12)
    with support.settings(spark, {"spark.sql.files.maxPartitionBytes": "2700"}):
        store = write_token_store(
            docs_df, get_tokenizer_path(WORDWISE), out_dir, end_id=2
        )
        single_doc_df = store.read(spark.range(8, 9).toDF("doc_id"))
        assert (single_doc_df.rdd.getNumPartitions(), single_doc_df.count()) == (1, 1)
    assert (
        max(
            n_rows
            for _, n_rows in collect_sorted_tuples(store.index.groupBy("shard").count())
        )
        < len(doc_ids) / 4
    )
    expected_ids = reference_token_ids(
        WORDWISE, [f"text {doc_id:04d}" for doc_id in sorted(doc_ids)], 2
    )
    assert collect_sorted_tuples(store.read()) == list(
        zip(
            sorted(doc_ids), accumulate(map(len, expected_ids), initial=0), expected_ids
        )
    )


def test_report_matches_reference_token_ids(sample_store, medium_dir):
    docs = sorted(read_table(medium_dir, "documents"), key=lambda row: row["doc_id"])
    expected_ids = [
        np.array(ids, "<u4")
        for ids in reference_token_ids(
            WORDWISE, [row["text"] for row in docs], jobs.END_ID
        )
    ]
    expected = [
        dict(
            doc_id=row["doc_id"],
            start=offset,
            n_tokens=len(ids),
            ids_crc32=zlib.crc32(ids.tobytes()),
        )
        for row, offset, ids in zip(
            docs, accumulate(map(len, expected_ids), initial=0), expected_ids
        )
    ]
    assert_same_rows(sample_store[1], expected)


def test_shards_are_standard_zstd_and_dictionary_improves_short_document_compression(
    sample_store,
):
    store_dir, report = sample_store
    index = pq.read_table(store_dir / "index").sort_by("doc_id").to_pylist()
    shard_bytes = b"".join(
        (store_dir / name).read_bytes()
        for name in sorted({row["shard"] for row in index})
    )
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict((store_dir / "dictionary").read_bytes())
    )
    token_stream = np.frombuffer(
        decompressor.stream_reader(
            io.BytesIO(shard_bytes), read_across_frames=True
        ).read(),
        "<u2",
    )
    ids_by_doc = {
        row["doc_id"]: token_stream[row["start"] :][: row["n_tokens"]] for row in index
    }
    assert all(
        zlib.crc32(ids_by_doc[row["doc_id"]].astype("<u4").tobytes())
        == row["ids_crc32"]
        for row in report
    )
    assert (
        len(token_stream)
        == json.loads((store_dir / "manifest.json").read_text())["n_tokens"]
    )

    short_docs = [row for row in index if row["n_tokens"] < 500]
    baseline_compressor = zstandard.ZstdCompressor(write_checksum=True)
    size_without_dictionary = sum(
        len(baseline_compressor.compress(ids_by_doc[row["doc_id"]].tobytes()))
        for row in short_docs
    )
    assert sum(row["n_bytes"] for row in short_docs) < 0.9 * size_without_dictionary


def test_reads_only_requested_documents_and_detects_corruption(spark, out_dir):
    texts = [f"Document number {i} is here." for i in range(50)]
    store = write_token_store(
        documents(spark, enumerate(texts)), get_tokenizer_path(WORDWISE), out_dir
    )
    # Deliberately corrupt one frame.
    index_row = store.index.filter("doc_id = 20").first()
    content = bytearray(Path(out_dir, index_row.shard).read_bytes())
    content[index_row.offset + index_row.n_bytes - 6] ^= 1
    Path(out_dir, index_row.shard).write_bytes(content)

    requested_df = spark.createDataFrame(
        [(19,), (21,), (21,), (22,), (999,), (None,)], "doc_id int"
    )
    expected = list(
        zip(
            (19, 21, 22),
            reference_token_ids(WORDWISE, [texts[19], texts[21], texts[22]]),
        )
    )
    assert collect_sorted_tuples(store.read(requested_df).drop("start")) == expected
    with pytest.raises(Exception, match="ZstdError"):
        store.read().collect()
    Path(out_dir, "dictionary").write_bytes(b"another")
    Path(out_dir, ".dictionary.crc").unlink(missing_ok=True)
    with pytest.raises(ValueError, match="not the one"):
        TokenStore(spark, out_dir)


def test_unset_tokenizer_dir_raises_descriptive_error(spark, small_dir, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(FileNotFoundError, match="set TOKENIZER_DIR"):
        jobs.stored_token_ids(spark, small_dir)
