"""Tests for tokenization, TFRecord framing, and reading and writing record shards."""

import struct
import zlib
from collections import Counter
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from storepulse.llm import framing, queries, records, tokens
from tests.llm.corpora import (
    create_documents_df,
    generate_text,
    encode_text,
    tokenizer,
    get_tokenizer_path,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,'!1aZé日😀\x1c\x85\xa0\u2003\u3000",
    "'s",
    "'ll",
    "  ",
    "\n\n",
    "word",
    "<|endoftext|>",
]
TOKENIZER_FILES = ("byte_bpe_50k.json", "word_bpe_49k.json")


@pytest.fixture(scope="module")
def encoders():
    return {
        name: tokens.TokenEncoder(Path(get_tokenizer_path(name)).read_text("utf-8"), 7)
        for name in TOKENIZER_FILES
    }


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join)
        | st.text(),
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, name, texts):
    ids, offsets = encoders[name].encode(pa.array(texts, pa.string()))
    expected = [
        [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, 7]
        for text in texts
    ]
    assert [ids[begin:end].tolist() for begin, end in pairwise(offsets)] == expected


def test_small_word_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_MEMORY_SLOTS", 8)
    monkeypatch.setattr(tokens, "_MEMORY_BYTES", 10_000)
    encoder = tokens.TokenEncoder(Path(get_tokenizer_path()).read_text("utf-8"), 0)
    for seed in (1, 1, 2, 3, 1):
        assert encoder.encode(pa.array([generate_text(seed, 200)]))[
            0
        ].tolist() == encode_text(generate_text(seed, 200))


def plain_crc32c(message: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in message:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
    return crc ^ 0xFFFFFFFF


def masked_crc(message: bytes) -> bytes:
    checksum = plain_crc32c(message)
    return struct.pack(
        "<I", ((checksum >> 15 | checksum << 17) + 0xA282EAD8) & 0xFFFFFFFF
    )


def test_crc32c_matches_test_vector_and_bitwise_reference():
    assert framing.crc32c([b"123456789"]).tolist() == [0xE3069283]
    messages = [
        np.random.default_rng(size).bytes(size)
        for size in (0, 1, 123, 124, 125, 128, 1000, 9000)
    ]
    assert framing.crc32c(messages).tolist() == list(map(plain_crc32c, messages))


def test_detects_corruption_in_any_record_byte():
    (record,) = framing.encode_records([b"payload"])
    corrupt_records = [
        record[:pos] + bytes([record[pos] ^ 1]) + record[pos + 1 :]
        for pos in range(len(record))
    ]
    assert framing.decode_records([record, *corrupt_records, record[:-1], b""]) == [
        b"payload",
        *[None] * (len(record) + 2),
    ]


def test_records_round_trip_in_id_order(spark, corpus_dir, corpus, as_if_large):
    stored_rows = sorted(
        queries.token_records(spark, corpus_dir).collect(), key=lambda row: row.start
    )
    encoded_docs = [
        (row["doc_id"], np.array(encode_text(row["text"]), "<u4")) for row in corpus
    ]
    assert Counter(
        (row.doc_id, row.n_tokens, row.ids_crc32) for row in stored_rows
    ) == Counter(
        (doc_id, len(token_ids), zlib.crc32(token_ids))
        for doc_id, token_ids in encoded_docs
    )
    assert [row.start for row in stored_rows] == list(
        accumulate((row.n_tokens for row in stored_rows), initial=0)
    )[:-1]
    sort_keys = [(row.doc_id is not None, row.doc_id or 0) for row in stored_rows]
    assert sort_keys == sorted(sort_keys)


ROWS = [(doc_id, generate_text(doc_id, doc_id)) for doc_id in range(40)]


@pytest.fixture
def folder(spark, tmp_path, as_if_large):
    records.write_records(
        create_documents_df(spark, ROWS[::-1]), str(tmp_path / "my records")
    )
    return tmp_path / "my records"


def test_shards_are_standard_tfrecord_files(folder):
    data = b"".join(shard.read_bytes() for shard in sorted(folder.glob("*.tfrecord")))
    payloads = []
    while data:
        (length,) = struct.unpack("<Q", data[:8])
        payload = data[12 : 12 + length]
        assert (data[8:12], data[12 + length : 16 + length]) == (
            masked_crc(data[:8]),
            masked_crc(payload),
        )
        payloads.append(np.frombuffer(payload, "<u2").tolist())
        data = data[16 + length :]
    assert payloads == [encode_text(text) for _, text in ROWS]


def test_shuffled_read_is_deterministic_and_returns_each_record_once(spark, folder):
    first_read, second_read = (
        records.read_records(spark, str(folder), shuffle_seed=3).collect()
        for _ in range(2)
    )
    assert first_read == second_read and [row.doc_id for row in first_read] != list(
        range(40)
    )
    assert sorted(
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in first_read
    ) == [(doc_id, encode_text(text)) for doc_id, text in ROWS]


def test_corrupt_shard_fails_read_and_is_not_overwritten(spark, folder):
    shard = min(folder.glob("*.tfrecord"))
    # Simulate corruption by overwriting the first payload byte.
    shard.write_bytes(shard.read_bytes()[:12] + b"\xff" + shard.read_bytes()[13:])
    with pytest.raises(Exception, match="Corrupt record at byte 0"):
        records.read_records(spark, str(folder)).collect()
    with pytest.raises(FileExistsError):
        records.write_records(create_documents_df(spark, ROWS), str(folder))


def test_large_token_ids_use_four_bytes(spark, tmp_path):
    records.write_records(
        create_documents_df(spark, [(1, "some text")]), str(tmp_path), end_id=70_000
    )
    (row,) = records.read_records(spark, str(tmp_path)).collect()
    assert (row.id_bytes, np.frombuffer(row.ids, "<u4").tolist()) == (
        4,
        encode_text("some text", 70_000),
    )
