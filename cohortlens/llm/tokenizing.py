"""Tokenize texts with the Hugging Face ``tokenizers`` library."""

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit
from tokenizers import AddedToken, Tokenizer

from cohortlens.llm.arrays import (
    to_python_list,
    iter_chunk_slices,
    build_list_array,
    lengths_to_offsets,
    split_words,
)

ENCODING_BLOCK_BYTES = 8 << 20

_WORD_CACHE_BYTES = 10 << 20
_WORDS_PER_CALL = 256
_LETTER_PUNCTUATION_PATTERN = "([A-Za-zß-öø-ÿ])([.,;:!?])"


@dataclass(frozen=True)
class TextTokenizer:
    """Wraps a tokenizer's JSON ``definition``. Applies no special tokens, truncation or padding.

    Set ``by_word`` only if the tokenizer discards whitespace and uses no context across whitespace
    or between a letter and the punctuation after it. Each task then encodes every distinct word
    once, which produces the same ids several times faster.
    """

    definition: str
    by_word: bool = False

    @classmethod
    def from_file(cls, path: str | Path, by_word: bool = False) -> "TextTokenizer":
        return cls(Path(path).read_text(encoding="utf-8"), by_word)

    def load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encoder(self) -> "_TextEncoder | _WordEncoder":
        """Return a task-local callable that maps an Arrow array of texts to lists of token ids."""
        return (
            _CachingWordEncoder(self.load())
            if self.by_word
            else _TextEncoder(self.load())
        )


def count_tokens(text: Column, tokenizer: TextTokenizer) -> Column:
    """Return the number of tokens in ``text``, or 0 if it is null."""

    @arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = tokenizer.encoder()
        for texts in batches:
            for chunk_slice in iter_chunk_slices(texts, ENCODING_BLOCK_BYTES):
                yield pc.list_value_length(encode(texts[chunk_slice])).cast(pa.int64())

    return count(coalesce(text, lit("")))


class _TextEncoder:
    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        token_ids = [_ids(self._tokenizer, text) for text in to_python_list(texts)]
        return pa.array(token_ids, pa.list_(pa.int32()))


class _CachingWordEncoder:
    """Caches the token ids of the first words seen, which in practice include all frequent words."""

    def __init__(self, tokenizer: Tokenizer):
        # Words never contain a newline, so it can be added as a separator token to batch many words.
        tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        self._tokenizer = tokenizer
        self._divider = tokenizer.token_to_id("\n")
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        spaced_texts = pc.replace_substring_regex(
            texts.cast(pa.string()), _LETTER_PUNCTUATION_PATTERN, r"\1 \2"
        )
        offsets, words = split_words(spaced_texts)
        n_cached = len(self._words)
        merged_words = pa.concat_arrays(
            [self._words, words.dictionary]
        ).dictionary_encode()
        token_ids = pa.concat_arrays(
            [
                self._ids,
                *self._encode(to_python_list(merged_words.dictionary[n_cached:])),
            ]
        )
        word_bytes = pc.binary_length(merged_words.dictionary).to_numpy()
        n_to_cache = word_bytes.cumsum().searchsorted(_WORD_CACHE_BYTES)
        self._words, self._ids = (
            merged_words.dictionary[:n_to_cache],
            token_ids[:n_to_cache],
        )
        ids_per_word = token_ids.take(
            merged_words.indices[n_cached:].take(words.indices)
        )
        return build_list_array(
            ids_per_word.offsets.to_numpy()[offsets], ids_per_word.values
        )

    def _encode(self, words: list[str]) -> Iterator[pa.ListArray]:
        for start in range(0, len(words), _WORDS_PER_CALL):
            token_ids = _ids(
                self._tokenizer,
                "\n".join(words[start : start + _WORDS_PER_CALL]) + "\n",
            )
            lengths = (
                np.diff(np.flatnonzero(token_ids == self._divider), prepend=-1) - 1
            )
            yield build_list_array(
                lengths_to_offsets(lengths), token_ids[token_ids != self._divider]
            )


def _ids(tokenizer: Tokenizer, text: str) -> np.ndarray:
    (encoding,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
    return np.array(encoding.ids, np.int32)
