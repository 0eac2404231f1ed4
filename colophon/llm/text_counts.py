"""Exact counts for text quality filtering: words, symbols, duplicate lines and repeated n-grams."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from colophon.llm.arrays import RaggedArray, is_duplicated
from colophon.llm.corpus import Columns
from colophon.llm.words import Words, index_words

COUNTS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_REPEAT_WINDOW = 3


def count_features(texts: pa.Array, words: Words) -> Columns:
    """Compute the ``COUNTS_SCHEMA`` columns. ``word_chars`` counts the code points inside words."""
    return {
        "n_words": words.codes.lengths,
        "word_chars": words.codes.through(
            pc.utf8_length(words.distinct).to_numpy()
        ).sums(),
        "n_symbols": RaggedArray.of_bytes(texts).through(_IS_SYMBOL).sums(),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Count the non-blank lines that duplicate an earlier line of the same text."""
    line_lists = pc.split_pattern(texts, "\n")
    distinct, codes = index_words(line_lists.flatten(), line_lists.offsets.to_numpy())
    has_word = pc.binary_length(pc.ascii_trim_whitespace(distinct)).to_numpy() > 0
    lines = codes.where(has_word[codes.values])
    return lines.lengths - lines.tally()[0].lengths


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words covered by n-grams that repeat within a text, first occurrences included."""
    codes = words.codes
    n_distinct = len(words.distinct)
    starts = codes.window_starts(_REPEAT_WINDOW)
    ngram_keys = starts.owners()
    for offset in range(_REPEAT_WINDOW):
        if (int(ngram_keys.max(initial=0)) + 1) * n_distinct >= 1 << 63:
            ngram_keys = np.unique(ngram_keys, return_inverse=True)[1]
        ngram_keys = ngram_keys * n_distinct + codes.values[starts.values + offset]
    repeat_starts = starts.values[is_duplicated(ngram_keys)]
    is_covered = np.zeros(len(codes.values), bool)
    for offset in range(_REPEAT_WINDOW):
        is_covered[repeat_starts + offset] = True
    return codes.holding(is_covered).sums()
