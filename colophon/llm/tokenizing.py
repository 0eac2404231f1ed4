"""Encode text with the ``tokenizers`` library, caching token ids per distinct word."""

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from colophon.llm.arrays import RaggedArray
from colophon.llm.words import WordTokenCache, split_words

# The fast path handles words made of these letters, optionally followed by this punctuation.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x100))))
_PUNCTUATION = "!#$%&*,.:;?"


class TextEncoder:
    """Encodes texts like ``Tokenizer.encode`` without special tokens, padding or truncation.

    Two fast paths are enabled if probing the tokenizer shows that they are safe. If whitespace is
    only a separator, each distinct word is encoded once. If letters are also normalized
    independently and never split by the pre-tokenizer, alphabetic words are passed directly to the
    model, which is four times as fast.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        whitespace_probe = " a b\tc\nd\ve\ff\rg  .  .\n"
        self.is_word_wise = self._pieces(
            whitespace_probe
        ) == whitespace_probe.split() and all(
            token.split() == [token] for token in added
        )
        self._spellings = {
            ord(letter): "".join(self._pieces(letter)) for letter in _LETTERS
        }
        normalized_letters = _LETTERS.translate(self._spellings)
        self.is_letter_wise = all(
            self._pieces(_LETTERS + punct) == [normalized_letters, punct]
            for punct in _PUNCTUATION
        ) and all(token.strip(_LETTERS + _PUNCTUATION) for token in added)
        self._memo = WordTokenCache()

    def __call__(self, texts: pa.Array) -> RaggedArray:
        if not self.is_word_wise:
            return self._encode_each(texts)
        encode = self._encode_words if self.is_letter_wise else self._encode_each
        return self._memo.ids(split_words(texts), encode)

    def _pieces(self, text: str) -> list[str]:
        """Normalize and pre-tokenize a text, returning the pieces that the model receives."""
        normalizer = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            [piece for piece, _ in splitter.pre_tokenize_str(text)]
            if splitter
            else [text]
        )

    def _encode(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_each(self, texts: pa.Array) -> RaggedArray:
        return _to_ragged(list(map(self._encode, texts.to_pylist())))

    def _encode_words(self, words: pa.Array) -> RaggedArray:
        punct_pattern = f"^([{_LETTERS}]+)([{_PUNCTUATION}]+)$"
        distinct, codes = split_words(
            pc.replace_substring_regex(words, punct_pattern, r"\1 \2")
        )
        alpha_mask = pc.match_substring_regex(distinct, f"^[{_LETTERS}]+$").to_numpy(
            False
        )
        tokenize = self._tokenizer.model.tokenize
        ids = [
            (
                [token.id for token in tokenize(part.translate(self._spellings))]
                if is_alpha
                else self._encode(part)
            )
            for part, is_alpha in zip(distinct.to_numpy(False), alpha_mask.tolist())
        ]
        return codes.expand(_to_ragged(ids))


def _to_ragged(ids: list[list[int]]) -> RaggedArray:
    return RaggedArray.of_lists(pa.array(ids, pa.list_(pa.int32())))
