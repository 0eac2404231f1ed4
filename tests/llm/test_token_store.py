"""Tests that the rANS coder and token store round-trip the exact IDs of the tokenizers library."""

from functools import partial
from itertools import accumulate
from random import Random
from struct import pack
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from colophon.llm import queries
from colophon.llm.rans import (
    PRECISION_BITS,
    RansCoder,
    CorruptBlockError,
    quantize_frequencies,
)
from colophon.llm.token_store import read_token_store, write_token_store
from colophon.llm.tokenizing import TextEncoder
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import assert_same_rows, load, collect_rows

EDGE_CASE_FRAGMENTS = [
    *" \n\xa0\x85'sa1.\u0301\u0338\u0130\u03a3\u1100\u1161\u0344\u2000",
    "<|endoftext|>",
]
TEXT_FRAGMENTS = (
    st.sampled_from(EDGE_CASE_FRAGMENTS)
    | st.text(max_size=2)
    | st.text(st.characters(max_codepoint=255))
)


def build_coder(ids):
    unique_ids, counts = np.unique(ids, return_counts=True)
    return RansCoder(unique_ids, quantize_frequencies(counts))


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(queries.resolve_tokenizer_path(queries.WORD_TOKENIZER))


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return TextEncoder(tokenizer.to_str())


@pytest.fixture(scope="module")
def long_block():
    ids = np.random.default_rng(0).zipf(1.3, 2_300_001) % 50_000
    coder = build_coder(ids)
    return ids, coder, coder.encode(ids)


@settings(deadline=None, database=None, max_examples=25)
@given(st.lists(st.sampled_from([0, 1, 2, 70_000]), min_size=1, max_size=1200))
def test_coder_round_trips_arbitrary_ids(values):
    ids = np.array(values)
    assert build_coder(ids).decode(build_coder(ids).encode(ids)).tolist() == values


def test_block_size_is_close_to_entropy_bound(long_block):
    ids, coder, block = long_block
    counts = np.unique(ids, return_counts=True)[1]
    assert len(block) < 1.04 * -(counts * np.log2(counts / len(ids))).sum() / 8
    assert (coder.decode(block) == ids).all()


@pytest.mark.parametrize(
    ("first", "count"), [(0, 1), (766_000, 2000), (2_300_000, 9), (5, 0)]
)
def test_decodes_range_from_checkpoint(long_block, first, count):
    ids, coder, block = long_block
    assert (
        coder.decode(block, first, count).tolist()
        == ids[first : first + count].tolist()
    )


def test_rejects_corrupt_blocks_and_mismatched_frequency_table():
    ids = np.arange(3000) % 7
    block = build_coder(ids).encode(ids)
    # Deliberately corrupt blocks: truncated, empty and bit-flipped.
    for corrupt_block in (
        block[:-5],
        b"",
        block[:40] + bytes([block[40] ^ 1]) + block[41:],
    ):
        with pytest.raises(CorruptBlockError):
            build_coder(ids).decode(corrupt_block)
    with pytest.raises(CorruptBlockError):
        build_coder(ids % 5).decode(block)
    with pytest.raises(ValueError, match="frequency table"):
        build_coder(ids % 5).encode(ids)


def test_quantization_keeps_rare_id_frequencies_nonzero():
    frequencies = quantize_frequencies(np.array([10**15, 1, 1]))
    assert frequencies.tolist() == [2**PRECISION_BITS - 2, 1, 1]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.lists(TEXT_FRAGMENTS).map("".join), min_size=1))
def test_per_word_encoding_matches_tokenizer(tokenizer, encoder, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    for _ in range(2):
        assert encoder(pa.array(texts)).to_lists().to_pylist() == expected


def test_fast_path_matches_tokenizer_for_all_latin1_pairs(tokenizer, encoder):
    texts = [
        " ".join(chr(first) + chr(second) for second in range(256))
        for first in range(256)
    ]
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.is_word_wise and encoder.is_letter_wise
    assert encoder(pa.array(texts)).to_lists().to_pylist() == expected


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_store_contains_all_rows_in_doc_id_order(spark, tmp_path, name):
    rng = Random(0)
    tokenizer_path = queries.resolve_tokenizer_path(name)
    records = [
        *((doc_id, generate_text(rng, doc_id)) for doc_id in rng.sample(range(99), 60)),
        *EDGE_CASE_ROWS,
    ]
    write_token_store(
        make_documents_df(spark, records), str(tmp_path), tokenizer_path, end_id=70_000
    )
    actual = sorted(
        collect_rows(read_token_store(spark, str(tmp_path)), "start", "doc_id", "ids")
    )
    encode = partial(
        Tokenizer.from_file(tokenizer_path).encode, add_special_tokens=False
    )
    expected = [(doc_id, *encode(text or "").ids, 70_000) for doc_id, text in records]
    assert_same_rows([(doc_id, *ids) for _, doc_id, ids in actual], expected)
    starts, doc_ids, ids = zip(*actual)
    assert list(doc_ids) == [
        *sorted(doc_id for doc_id, _ in records if doc_id is not None),
        None,
        None,
    ]
    assert list(starts) == [0, *accumulate(map(len, ids[:-1]))]
    assert len(list(tmp_path.glob("blocks/shard=*"))) > 1


def test_reads_empty_store(spark, tmp_path):
    tokenizer_path = queries.resolve_tokenizer_path(queries.WORD_TOKENIZER)
    write_token_store(
        make_documents_df(spark, []), str(tmp_path), tokenizer_path, end_id=2
    )
    assert collect_rows(read_token_store(spark, str(tmp_path))) == []


def test_query_returns_offset_and_checksum_per_document(spark, sample_dir, tokenizer):
    expected, start = [], 0
    for doc in sorted(load(sample_dir, "documents"), key=lambda doc: doc["doc_id"]):
        ids = [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 2]
        expected.append(
            (doc["doc_id"], start, len(ids), crc32(pack(f"<{len(ids)}I", *ids)))
        )
        start += len(ids)
    assert_same_rows(queries.token_store(spark, sample_dir), expected)
