"""A SentencePiece model implemented as a cascade of weighted finite-state transducers.

1. The *normaliser* rewrites whitespace. Its state is the class of the last byte read.
2. The *lexicon* is a trie from bytes to pieces. An out-of-vocabulary character takes a byte
   fallback arc, which encodes it as byte pieces.
3. The *grammar* weights a piece given the previous one. In a unigram model the weight is the
   piece's negative log probability. In a BPE model it is infinite for pairs that the merges would
   not leave adjacent, so the only path of finite weight is the BPE encoding.

An input is composed with the cascade on the fly, and its encoding is the shortest path in the
tropical semiring. The search is vectorized across inputs and advances one byte per step.
"""

from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from colophon.llm.arrays import RaggedArray, lookup_sorted, offsets_from_sizes
from colophon.llm.words import Words, index_words

SPACE_MARKER = "\u2581"

# Sentinel id: byte fallback on an arc, or "no previous piece" as a grammar state.
NO_PIECE = -1

_SPACE = ord(" ")

# In a unigram model, an out-of-vocabulary character costs this much more than the rarest piece.
_FALLBACK_PENALTY = 10.0

# Past this byte offset too few words remain for vectorization to pay off, so use a scalar loop.
_LOCKSTEP_WIDTH = 256


class Normaliser(NamedTuple):
    """Whitespace transducer.

    In ``copies[state, is_space]``, 0 drops a byte, 1 copies it, and 2 inserts a space before it.
    """

    copies: np.ndarray
    trims: bool

    @classmethod
    def compile(cls, add_prefix: bool, squeeze_spaces: bool) -> "Normaliser":
        """Build the table for three states: after a non-space, after a space, and start of text."""
        space = int(not squeeze_spaces)
        start = 1 + add_prefix
        return cls(
            np.array([[1, space], [2 - space, space], [start, start]], np.uint8),
            not space,
        )

    def __call__(self, texts: pa.Array) -> RaggedArray:
        """Return each text's normalized bytes, with ``SPACE_MARKER`` replaced by an ASCII space."""
        texts = pc.replace_substring(texts, SPACE_MARKER, " ")
        content = RaggedArray.of_bytes(
            pc.ascii_ltrim(texts, " ") if self.trims else texts
        )
        is_space = (content.values == _SPACE).view(np.uint8)
        states = np.roll(is_space, 1)
        states[content.offsets[:-1][content.lengths > 0]] = 2
        copies = self.copies.ravel()[2 * states + is_space]
        keep_mask = copies > 0
        output = np.insert(
            content.values[keep_mask], np.flatnonzero(copies[keep_mask] == 2), _SPACE
        )
        return RaggedArray(output, offsets_from_sizes(content.holding(copies).sums()))


class Lexicon(NamedTuple):
    """A byte trie: sorted ``arcs``, each encoded as ``256 * state + byte``, map to ``targets``."""

    arcs: np.ndarray
    targets: np.ndarray
    outputs: np.ndarray
    """The id of the piece that ends at each state, or ``NO_PIECE``."""
    joined: np.ndarray
    """Indexed by ``256 * a + b``: whether byte ``b`` can follow ``a`` in a piece or character."""

    @classmethod
    def compile(cls, vocab: dict[str, int]) -> "Lexicon":
        arcs, outputs = {}, {}
        joined = np.zeros((256, 256), bool)
        joined[:, 0x80:0xC0] = True
        for piece, piece_id in vocab.items():
            piece_bytes, state = list(piece.encode()), 0
            for byte in piece_bytes:
                state = arcs.setdefault(256 * state + byte, len(arcs) + 1)
            outputs[state] = piece_id
            joined[piece_bytes[:-1], piece_bytes[1:]] = True
        labels, targets = np.array(sorted(arcs.items())).T.copy()
        pieces = np.array(
            [outputs.get(state, NO_PIECE) for state in range(len(arcs) + 1)]
        )
        return cls(labels, targets, pieces, joined.ravel())

    def cut(self, content: RaggedArray) -> Words:
        """Split texts at positions that no arc crosses.

        Every path passes through these positions, so the parts can be encoded independently.
        """
        data = content.values
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joined[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[content.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        offsets = np.searchsorted(boundaries, content.offsets)
        return index_words(RaggedArray(data, boundaries).to_binary(), offsets)

    def compose(self, inputs: RaggedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and piece id of every arc over the input bytes, longest first."""
        data = inputs.values
        char_starts = starts = np.flatnonzero(data & 0xC0 != 0x80)
        char_ends = np.append(char_starts[1:], len(data))[: len(char_starts)]
        input_ends = np.repeat(inputs.offsets[1:], inputs.lengths)
        fallback_ends = np.zeros(len(data), np.int64)
        fallback_ends[char_starts] = char_ends
        matches = []
        ends = starts
        states = np.zeros_like(starts)
        while len(starts):
            states = lookup_sorted(self.arcs, self.targets, 256 * states + data[ends])
            ends, pieces = ends + 1, self.outputs[states]
            is_final = pieces != NO_PIECE
            matches.append([starts[is_final], ends[is_final], pieces[is_final]])
            fallback_ends[starts[is_final & (ends == fallback_ends[starts])]] = 0
            active = (states > 0) & (ends < input_ends[starts])
            starts = starts[active]
            ends = ends[active]
            states = states[active]
        oov_starts = np.flatnonzero(fallback_ends)
        fallback_arcs = [
            oov_starts,
            fallback_ends[oov_starts],
            np.full(len(oov_starts), NO_PIECE),
        ]
        return tuple(np.hstack([*matches[::-1], fallback_arcs]))


class UnigramGrammar(NamedTuple):
    """A single-state grammar: a piece's cost does not depend on the previous piece."""

    costs: np.ndarray

    @classmethod
    def compile(cls, vocab: dict[str, int], scores: np.ndarray) -> "UnigramGrammar":
        return cls(
            np.append(-scores, _FALLBACK_PENALTY - scores[list(vocab.values())].min())
        )

    def weigh(self, previous: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        return self.costs[pieces]


class MergeGrammar(NamedTuple):
    """Allows two adjacent pieces only if BPE encodes their concatenation as exactly that pair.

    A sequence is the BPE encoding of its text if and only if this holds for every adjacent pair
    (Berglund and van der Merwe, 2023). The tables record each piece's merge sequence in isolation:
    its ``left`` and ``right`` edge symbols before each step, and the ``rank`` of the next merge.
    """

    first_steps: np.ndarray
    left: np.ndarray
    right: np.ndarray
    rank: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray
    costs: np.ndarray

    @classmethod
    def compile(cls, vocab: dict[str, int], scores: np.ndarray) -> "MergeGrammar":
        ranks = {piece: -float(scores[piece_id]) for piece, piece_id in vocab.items()}
        first_steps = np.zeros(len(scores) + 1, np.int64)
        costs = np.ones(len(scores) + 1)
        steps, pairs = [(NO_PIECE, NO_PIECE, np.inf)], {}
        for piece, piece_id in vocab.items():
            first_steps[piece_id], symbols, rank = len(steps), list(piece), 0.0
            while rank < np.inf:
                merge_ranks = [
                    ranks.get(a + b, np.inf) for a, b in zip(symbols, symbols[1:])
                ]
                rank = min(merge_ranks, default=np.inf)
                steps.append((vocab[symbols[0]], vocab[symbols[-1]], rank))
                if rank < np.inf:
                    index = merge_ranks.index(rank)
                    symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
            if len(symbols) > 1:
                costs[piece_id] = np.inf
            for split in range(1, len(piece)):
                if piece[:split] in vocab and piece[split:] in vocab:
                    pairs[vocab[piece[:split]] << 32 | vocab[piece[split:]]] = ranks[
                        piece
                    ]
        sorted_pairs = sorted(pairs)
        pair_ranks = np.array([pairs[pair] for pair in sorted_pairs])
        columns = map(np.array, zip(*steps))
        return cls(
            first_steps, *columns, np.array(sorted_pairs, np.int64), pair_ranks, costs
        )

    def weigh(self, previous: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        step_pairs = self.first_steps[previous] << 32 | self.first_steps[pieces]
        distinct, inverse = np.unique(step_pairs, return_inverse=True)
        merged = self._merge_across(distinct >> 32, distinct & 0xFFFFFFFF)
        return np.where(merged[inverse], np.inf, self.costs[pieces])

    def _merge_across(self, lhs: np.ndarray, rhs: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges by rank and flag pairs that merge across the boundary."""
        merged = np.zeros(len(lhs), bool)
        rows = np.arange(len(lhs))
        while len(rows):
            boundary_pair = self.right[lhs] << 32 | self.left[rhs]
            boundary_rank = lookup_sorted(
                self.pairs, self.pair_ranks, boundary_pair, np.inf
            )
            lhs_rank = self.rank[lhs]
            rhs_rank = self.rank[rhs]
            # On equal ranks, the leftmost merge is applied first.
            crosses = (boundary_rank < lhs_rank) & (boundary_rank <= rhs_rank)
            merged[rows[crosses]] = True
            active = ~crosses & (np.minimum(lhs_rank, rhs_rank) < np.inf)
            lhs = (lhs + (lhs_rank <= rhs_rank))[active]
            rhs = (rhs + (lhs_rank > rhs_rank))[active]
            rows = rows[active]
        return merged


def shortest_paths(
    lexicon: Lexicon,
    grammar: UnigramGrammar | MergeGrammar,
    byte_ids: np.ndarray,
    words: pa.Array,
) -> RaggedArray:
    """Return the piece ids on the shortest (Viterbi) path through each normalized word.

    One state per position is enough: a unigram grammar has only one state, and under BPE each
    prefix has a unique encoding.
    """
    inputs = RaggedArray.of_bytes(words)
    starts, ends, pieces = lexicon.compose(inputs)
    depths = inputs.positions()
    # Position 0 is the shared start node of all words.
    sources = starts * (depths[starts] > 0)
    n_nodes = len(inputs.values) + 1
    last_piece = np.full(n_nodes, NO_PIECE)
    backpointer = np.zeros(n_nodes, np.int64)
    distance = np.full(n_nodes, np.inf)
    distance[0] = 0
    order = np.argsort(depths[ends - 1], kind="stable")
    depth_offsets = np.searchsorted(
        depths[ends[order] - 1], np.arange(_LOCKSTEP_WIDTH + 1)
    )
    *arcs_by_depth, deep_arcs = np.split(order, depth_offsets)
    for arcs in filter(len, arcs_by_depth):
        costs = distance[sources[arcs]] + grammar.weigh(
            last_piece[sources[arcs]], pieces[arcs]
        )
        np.minimum.at(distance, ends[arcs], costs)
        # The last write wins, so assign in reverse to break ties in favor of the longest arc.
        best = arcs[costs == distance[ends[arcs]]][::-1]
        last_piece[ends[best]], backpointer[ends[best]] = pieces[best], starts[best]
    get_weight = cache(lambda *pair: grammar.weigh(*np.array(pair)[:, None])[0])
    for start, end, piece in zip(starts[deep_arcs], ends[deep_arcs], pieces[deep_arcs]):
        if (cost := distance[start] + get_weight(last_piece[start], piece)) < distance[
            end
        ]:
            distance[end], last_piece[end], backpointer[end] = cost, piece, start

    on_path = np.zeros(n_nodes, bool)
    frontier = inputs.offsets[1:][inputs.lengths > 0]
    while len(frontier):
        on_path[frontier] = True
        frontier = backpointer[frontier]
        frontier = frontier[depths[frontier] > 0]
    path_starts = backpointer[on_path]
    path_pieces = last_piece[on_path]
    is_fallback = np.repeat(
        path_pieces == NO_PIECE, np.flatnonzero(on_path) - path_starts
    )
    output_ids = np.full(len(inputs.values), NO_PIECE, np.int32)
    output_ids[path_starts] = path_pieces
    output_ids[is_fallback] = byte_ids[inputs.values[is_fallback]]
    return inputs.holding(output_ids).where(output_ids != NO_PIECE)
