"""Encode texts to SentencePiece ids and decode them back, without a shuffle."""

from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from colophon.llm.arrays import RaggedArray
from colophon.llm.corpus import Columns, annotate_rows, valid_utf8_text
from colophon.llm.transducer import (
    SPACE_MARKER,
    Lexicon,
    MergeGrammar,
    Normaliser,
    UnigramGrammar,
    shortest_paths,
)
from colophon.llm.words import WordTokenCache


class PieceCodec:
    """A compiled SentencePiece model: a few megabytes of arrays, bounded by the vocabulary size."""

    def __init__(
        self,
        normaliser: Normaliser,
        lexicon: Lexicon,
        grammar: UnigramGrammar | MergeGrammar,
        byte_ids: np.ndarray,
        surfaces: list[bytes],
        initial_surfaces: list[bytes],
    ):
        self._normaliser = normaliser
        self._lexicon = lexicon
        self._search = partial(shortest_paths, lexicon, grammar, byte_ids)
        self._n_pieces = len(surfaces)
        self._surfaces = RaggedArray.of_bytes(pa.array([*surfaces, *initial_surfaces]))

    def encoder(self) -> Callable[[pa.Array], RaggedArray]:
        """Return a function that encodes texts to piece ids, caching the result for each word."""
        cache = WordTokenCache()
        return lambda texts: cache.ids(
            self._lexicon.cut(self._normaliser(texts)), self._search
        )

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each row of piece ids to bytes, inverting the lexicon and the normaliser."""
        if ((ids.values < 0) | (ids.values >= self._n_pieces)).any():
            raise ValueError(f"A piece id is not from 0 to {self._n_pieces - 1}.")
        text_ids = ids.where((self._surfaces.lengths > 0)[ids.values])
        text_ids.values[text_ids.offsets[:-1][text_ids.lengths > 0]] += self._n_pieces
        return text_ids.expand(self._surfaces).to_binary()


def load_codec(model_file: str) -> PieceCodec:
    """Compile a unigram or BPE model that has byte fallback and maps no characters."""
    model = ModelProto.FromString(Path(model_file).read_bytes())
    piece_types = ModelProto.SentencePiece
    spec = model.normalizer_spec
    grammars = {TrainerSpec.UNIGRAM: UnigramGrammar, TrainerSpec.BPE: MergeGrammar}
    if (
        model.trainer_spec.model_type not in grammars
        or not (model.trainer_spec.byte_fallback and spec.escape_whitespaces)
        or model.trainer_spec.treat_whitespace_as_suffix
        or spec.precompiled_charsmap
        or any(
            entry.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for entry in model.pieces
        )
    ):
        raise ValueError(
            "Expected a unigram or BPE model with byte fallback, the identity character map,"
            " space marks before words, and no user-defined or unused pieces."
        )
    piece_to_id = {}
    byte_ids = np.zeros(256, np.int64)
    surfaces = [b""] * len(model.pieces)
    for piece_id, entry in enumerate(model.pieces):
        if entry.type == piece_types.NORMAL:
            text = entry.piece.replace(SPACE_MARKER, " ")
            piece_to_id[text], surfaces[piece_id] = piece_id, text.encode()
        elif entry.type == piece_types.BYTE:
            surfaces[piece_id] = bytes.fromhex(entry.piece[3:5])
            byte_ids[surfaces[piece_id][0]] = piece_id
        elif entry.type == piece_types.UNKNOWN:
            surfaces[piece_id] = model.trainer_spec.unk_surface.encode()
    initial_surfaces = list(surfaces)
    if spec.add_dummy_prefix or spec.remove_extra_whitespaces:
        for piece_id in piece_to_id.values():
            initial_surfaces[piece_id] = surfaces[piece_id].removeprefix(b" ")
    scores = np.array([entry.score for entry in model.pieces])
    return PieceCodec(
        Normaliser.compile(spec.add_dummy_prefix, spec.remove_extra_whitespaces),
        Lexicon.compile(piece_to_id),
        grammars[model.trainer_spec.model_type].compile(piece_to_id, scores),
        byte_ids,
        surfaces,
        initial_surfaces,
    )


def encode_pieces(
    docs: DataFrame, codec: PieceCodec, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Tokenize each text, returning the ``carry`` columns and ``piece_ids, n_pieces, round_trip``.

    A null text has no pieces. ``round_trip`` is true if the ids decode to the original text. It is
    false if normalisation changed the text, e.g. for U+2581, which every model treats as a space.
    """
    encode = codec.encoder()

    def encode_batch(texts: pa.Array) -> Columns:
        ids = encode(texts)
        round_trip = pc.equal(codec.decode(ids), texts.cast(pa.binary()))
        return {
            "piece_ids": ids.to_lists(),
            "n_pieces": ids.lengths,
            "round_trip": round_trip,
        }

    schema = "piece_ids array<int>, n_pieces long, round_trip boolean"
    return annotate_rows(docs, valid_utf8_text(), encode_batch, schema, carry)


def decode_pieces(
    df: DataFrame, codec: PieceCodec, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's ``piece_ids``, returning the ``carry`` columns and ``text``.

    Null and control ids produce no text, invalid UTF-8 is replaced with U+FFFD, and an id outside
    the vocabulary fails the job.
    """

    def decode_batch(id_lists: pa.Array) -> Columns:
        return {"text": codec.decode(RaggedArray.of_lists(id_lists))}

    decoded = annotate_rows(
        df, F.array_compact("piece_ids"), decode_batch, "text binary", carry
    )
    return decoded.withColumn("text", F.make_valid_utf8(F.col("text").cast("string")))
