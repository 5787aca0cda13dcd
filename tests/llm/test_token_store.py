"""Tests that the token store round-trips the exact token IDs produced by tokenizing each full text."""

from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from clickmill.llm import encoding
from clickmill.llm.token_store import TokenStore
from clickmill.session import setting
from tests.llm.corpus import (
    documents,
    make_numbered_documents,
    make_edge_case_documents,
    prose,
    get_tokenizer_path,
)
from tests.support import order, collect_sorted_rows

EOS_TOKEN_ID = 2
TEXT_FRAGMENTS = [
    *"abZİßΣé語😀 \t\n\x1c\u00a0\u0301.,!'\"#0",
    "'s",
    "...",
    "<|endoftext|>",
    "word",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path())


@pytest.fixture(scope="module")
def encoder() -> encoding.Encoder:
    return encoding.Encoder(Path(get_tokenizer_path()).read_text("utf-8"), EOS_TOKEN_ID)


@pytest.fixture
def store(spark, tmp_path) -> TokenStore:
    return TokenStore(spark, str(tmp_path / "token store"))


def reference_token_ids(
    tokenizer: Tokenizer,
    text: str | None,
    id_type: str = "<u4",
    end: int = EOS_TOKEN_ID,
) -> bytes:
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end], id_type
    ).tobytes()


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(
    st.lists(
        st.one_of(st.text(), st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)),
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    assert encoder.by_word
    assert list(encoder.encode(pa.array(texts, pa.string()))) == [
        reference_token_ids(tokenizer, text, "<u2") for text in texts
    ]


def test_full_word_cache_does_not_change_token_ids(tokenizer, encoder, monkeypatch):
    monkeypatch.setattr(encoding, "_REMEMBERED_PIECES", 20)
    monkeypatch.setattr(encoding, "_BYTES_AT_ONCE", 2000)
    texts = [prose(seed) for seed in range(12)]
    assert list(encoder.encode(pa.array(texts))) == [
        reference_token_ids(tokenizer, text, "<u2") for text in texts
    ]


def test_edge_case_rows_round_trip_in_order_across_files(spark, store, tokenizer, odd):
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        store.write(odd, get_tokenizer_path(), EOS_TOKEN_ID)
    starts, doc_ids, lengths, token_ids = zip(
        *collect_sorted_rows(store.read(), "start", "doc_id", "n_tokens", "ids"),
        strict=True,
    )

    expected = [
        (row["doc_id"], reference_token_ids(tokenizer, row["text"]))
        for row in make_edge_case_documents()
    ]
    assert sorted(zip(doc_ids, token_ids, strict=True), key=order) == sorted(
        expected, key=order
    )
    assert list(doc_ids) == sorted(
        doc_ids, key=lambda doc_id: (doc_id is None, doc_id or 0)
    )
    assert list(starts) == [0, *accumulate(lengths)][:-1]
    assert store.index().select("file").distinct().count() > 1


def test_supports_whitespace_preserving_tokenizer_and_uint32_ids(spark, store):
    tokenizer_file = get_tokenizer_path("byte_bpe_50k.json")
    texts = ["two  spaces,\n\nand lines. ", prose(0)]
    store.write(
        documents(spark, make_numbered_documents(texts)), tokenizer_file, 70_000
    )
    assert store.manifest()["id_type"] == "<u4"
    expected = [
        reference_token_ids(Tokenizer.from_file(tokenizer_file), text, end=70_000)
        for text in texts
    ]
    assert collect_sorted_rows(store.read(), "doc_id", "ids") == list(
        enumerate(expected)
    )


def test_short_documents_support_random_access_and_compress_better_with_dictionary(
    spark, store, tokenizer
):
    texts = [f"{prose(seed % 20, 25)} {prose(seed, 8)}" for seed in range(600)]
    store.write(
        documents(spark, make_numbered_documents(texts)),
        get_tokenizer_path(),
        EOS_TOKEN_ID,
        dictionary_bytes=8000,
    )
    assert collect_sorted_rows(store.read([7, 8, 400]), "ids") == sorted(
        (reference_token_ids(tokenizer, texts[doc_id]),) for doc_id in (7, 8, 400)
    )

    data_dir = Path(store.path, store.manifest()["data"])
    entry = store.index().filter("doc_id = 400").first()
    frame = (data_dir / "frames" / entry.file).read_bytes()[entry.offset :][
        : entry.length
    ]
    dictionary = zstandard.ZstdCompressionDict((data_dir / "dictionary").read_bytes())
    assert dictionary.dict_id() != 0
    assert zstandard.ZstdDecompressor(dictionary).decompress(
        frame
    ) == reference_token_ids(tokenizer, texts[400], "<u2")
    size_without_dictionary = sum(
        len(zstandard.compress(reference_token_ids(tokenizer, text, "<u2")))
        for text in texts
    )
    assert (
        sum(file.stat().st_size for file in data_dir.glob("frames/*.zst"))
        < 0.7 * size_without_dictionary
    )


def test_read_detects_corruption_and_ignores_orphan_files(spark, store):
    store.write(
        documents(spark, make_numbered_documents([prose(0)])),
        get_tokenizer_path(),
        EOS_TOKEN_ID,
    )
    data_dir = Path(store.path, store.manifest()["data"])
    frames_file = data_dir / "frames" / store.index().first().file
    # Simulate an orphan file from a failed task, then data corruption.
    (data_dir / "frames" / "00000000-lost.zst").write_bytes(b"half a frame")
    assert store.read().count() == 1
    frames_file.write_bytes(frames_file.read_bytes()[:-4] + b"\0\0\0\0")
    with pytest.raises(PythonException, match="checksum"):
        store.read().count()
    (data_dir / "dictionary").write_bytes(b"another")
    (data_dir / ".dictionary.crc").unlink()
    with pytest.raises(ValueError, match="dictionary"):
        store.read()


def test_empty_input_creates_empty_store_that_cannot_be_overwritten(store, empty):
    store.write(empty, get_tokenizer_path(), EOS_TOKEN_ID)
    assert store.read().count() == 0
    with pytest.raises(FileExistsError):
        store.write(empty, get_tokenizer_path(), EOS_TOKEN_ID)
