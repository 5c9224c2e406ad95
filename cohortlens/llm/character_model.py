"""A character n-gram language model of word spellings, fitted on the full corpus."""

import string
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.arrays import to_python_list, split_batches
from cohortlens.llm.documents import text_or_empty

# Symbol ids: 0 is a word boundary, 1-26 are a-z, and 27 is any other letter.
BOUNDARY, OTHER_LETTER, SYMBOLS = 0, 27, 28
NGRAM_ORDER = 4


def char_to_symbol(character: str) -> int:
    """Map a lowercase character to its symbol id."""
    if character.isascii():
        return string.ascii_lowercase.find(character) + 1
    return OTHER_LETTER if character.isalpha() else BOUNDARY


@cache
def symbol_table() -> np.ndarray:
    """Build a lookup table of ``char_to_symbol`` for every Unicode code point."""
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    table = np.where(np.strings.isalpha(characters), OTHER_LETTER, BOUNDARY).astype(
        np.uint8
    )
    table[:128] = [char_to_symbol(chr(code_point)) for code_point in range(128)]
    return table


@dataclass(frozen=True)
class CharacterModel:
    """Log probabilities of each symbol given the previous three symbols in the same word.

    A history is encoded as a base-``SYMBOLS`` integer and is 0 at the start of a word. The table
    has 28**4 entries (2.5 MB) regardless of corpus size.
    """

    log_probabilities: np.ndarray

    def extend(self, history: int, symbols: tuple[int, ...]) -> tuple[int, float]:
        """Return the new history and the symbols' log probability. Repeated boundaries count once."""
        log_prob = 0.0
        for symbol in symbols:
            if ngram := history * SYMBOLS + symbol:
                log_prob += self.log_probabilities.item(ngram)
                history = (
                    0 if symbol == BOUNDARY else ngram % SYMBOLS ** (NGRAM_ORDER - 1)
                )
        return history, log_prob

    def extend_each(
        self, histories: np.ndarray, symbols: Iterable[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Vectorized ``extend``. Each array in ``symbols`` holds the next symbol for every history."""
        log_probs = np.zeros(len(histories), np.float32)
        for next_symbols in symbols:
            ngrams = histories * SYMBOLS + next_symbols
            log_probs += self.log_probabilities.take(ngrams) * (ngrams != 0)
            histories = (
                ngrams % SYMBOLS ** (NGRAM_ORDER - 1) * (next_symbols != BOUNDARY)
            )
        return histories, log_probs


def fit_character_model(docs: DataFrame) -> CharacterModel:
    """Fit the model on n-gram counts from all texts. An empty corpus gives a uniform distribution."""
    texts_df = docs.select(text_or_empty().cast("binary").alias("text"))
    partial_counts_df = texts_df.mapInArrow(_count_ngrams, "gram long, count long")
    totals = (
        partial_counts_df.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(SYMBOLS**NGRAM_ORDER)
    counts[totals["gram"].to_numpy()] = totals["count"].to_numpy()
    probabilities = _interpolate_witten_bell(counts.reshape([SYMBOLS] * NGRAM_ORDER))
    return CharacterModel(np.log(probabilities).astype(np.float32).ravel())


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # Non-ASCII characters map to OTHER_LETTER via their leading UTF-8 byte.
    table = bytes(char_to_symbol(chr(byte).lower()) for byte in range(128)) + bytes(
        [OTHER_LETTER] * 128
    )
    continuation_bytes = bytes(range(0x80, 0xC0))
    counts = np.zeros(SYMBOLS**NGRAM_ORDER, np.int64)
    for batch in split_batches(batches):
        joined = b" ".join([b" " * NGRAM_ORDER, *to_python_list(batch["text"]), b""])
        symbols = np.frombuffer(joined.translate(table, continuation_bytes), np.uint8)
        ngrams = symbols[NGRAM_ORDER:].astype(np.int32)
        in_word = True
        for lag in range(1, NGRAM_ORDER):
            prev_symbols = symbols[NGRAM_ORDER - lag : -lag] * in_word
            ngrams += prev_symbols * np.int32(SYMBOLS**lag)
            in_word = prev_symbols != BOUNDARY
        counts += np.bincount(ngrams, minlength=len(counts))
    seen_ngrams = np.flatnonzero(counts[1:]) + 1
    yield pa.record_batch({"gram": seen_ngrams, "count": counts[seen_ngrams]})


def _interpolate_witten_bell(counts: np.ndarray) -> np.ndarray:
    """Apply Witten-Bell smoothing: more distinct successors give the lower order more weight."""
    lower_order = (
        _interpolate_witten_bell(counts.sum(axis=0)) if counts.ndim > 1 else 1 / SYMBOLS
    )
    num_distinct = np.maximum(np.count_nonzero(counts, axis=-1, keepdims=True), 1)
    return (counts + num_distinct * lower_order) / (
        counts.sum(axis=-1, keepdims=True) + num_distinct
    )
