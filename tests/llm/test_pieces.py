"""Tests that the transducer's encoding and decoding match the sentencepiece library."""

from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from colophon.llm import queries
from colophon.llm.arrays import RaggedArray
from colophon.llm.pieces import decode_pieces, encode_pieces, load_codec
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df
from tests.support import assert_same_rows, load, collect_rows

TEXT_FRAGMENTS = [
    *"  \n\r\t\x00\u2581;.=-0aaelt\xe9\u6f22\U0001f9ff",
    "the",
    "ing",
    "<s>",
    " " * 17,
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=40).map(
        "".join
    )
)


@pytest.fixture(scope="module")
def model_file():
    return queries.resolve_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def codec(model_file):
    return load_codec(model_file)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


def assert_codec_matches_library(codec, library, texts):
    ids = codec.encoder()(pa.array(texts, pa.string()))
    expected = [library.encode(text) for text in texts]
    assert ids.to_lists().to_pylist() == expected
    assert codec.decode(ids).to_pylist() == [
        library.decode(piece_ids).encode() for piece_ids in expected
    ]


@settings(deadline=None, database=None, max_examples=200)
@given(TEXTS)
def test_arbitrary_text_matches_sentencepiece(codec, library, texts):
    assert_codec_matches_library(codec, library, texts)


def test_concatenated_pieces_match_bpe_segmentation(codec, library):
    rng = Random(0)
    pieces = [library.id_to_piece(piece_id) for piece_id in range(259, len(library))]
    assert_codec_matches_library(
        codec, library, [piece + "".join(rng.choices(pieces, k=2)) for piece in pieces]
    )


def test_very_long_words_match_bpe_segmentation(codec, library):
    dna_sequence = "".join(Random(0).choices("acgt", k=20_000))
    assert_codec_matches_library(
        codec, library, ["a" * 100_001, " " * 3001, "\xe9t" * 400, dna_sequence]
    )


@pytest.mark.parametrize("prefix", [True, False])
@pytest.mark.parametrize("squeeze", [True, False])
def test_unigram_model_selects_most_likely_segmentation(
    model_file, tmp_path, prefix, squeeze
):
    # Assign random scores instead of training a unigram model.
    model = ModelProto.FromString(Path(model_file).read_bytes())
    rng = Random(0)
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    model.normalizer_spec.add_dummy_prefix = prefix
    model.normalizer_spec.remove_extra_whitespaces = squeeze
    for piece in model.pieces:
        piece.score = -rng.randrange(2**12, 2**14) / 2**10
    (tmp_path / "model").write_bytes(model.SerializeToString())
    fragments = [fragment for fragment in TEXT_FRAGMENTS if fragment != "\u2581"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(1000)]
    library = SentencePieceProcessor(model_file=f"{tmp_path}/model")
    assert_codec_matches_library(load_codec(f"{tmp_path}/model"), library, texts)


def test_rejects_model_without_byte_fallback(model_file, tmp_path):
    model = ModelProto.FromString(Path(model_file).read_bytes())
    model.trainer_spec.byte_fallback = False
    (tmp_path / "model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="byte fallback"):
        load_codec(f"{tmp_path}/model")


def test_edge_case_rows_round_trip(spark, codec):
    encoded_df = encode_pieces(
        make_documents_df(spark, [*EDGE_CASE_ROWS, (1, "a\u2581b")]), codec
    )
    decoded_df = decode_pieces(encoded_df, codec, carry=("doc_id", "round_trip"))
    assert_same_rows(
        decoded_df,
        [
            *((doc_id, True, text or "") for doc_id, text in EDGE_CASE_ROWS),
            (1, False, "a b"),
        ],
    )
    assert (
        collect_rows(
            decode_pieces(encode_pieces(make_documents_df(spark, []), codec), codec)
        )
        == []
    )


def test_decoding_edge_case_ids_matches_sentencepiece(spark, codec, library):
    id_lists = [
        [1, 264, 2],
        [0, 264],
        [3 + 0xFF, 264],
        [3 + 32, 264],
        [],
        None,
        [None, 264],
    ]
    encoded_df = spark.createDataFrame(
        enumerate(id_lists), "doc_id long, piece_ids array<int>"
    )
    expected = [
        library.decode([piece_id for piece_id in ids or [] if piece_id is not None])
        for ids in id_lists
    ]
    assert_same_rows(decode_pieces(encoded_df, codec), list(enumerate(expected)))
    with pytest.raises(ValueError, match="piece id"):
        codec.decode(RaggedArray.of_lists(pa.array([[len(library)]])))


def test_query_encodes_every_document(spark, sample_dir, library):
    expected = {
        doc["doc_id"]: library.encode(doc["text"])
        for doc in load(sample_dir, "documents")
    }
    assert (
        dict(
            collect_rows(
                queries.sentence_pieces(spark, sample_dir), "doc_id", "piece_ids"
            )
        )
        == expected
    )
