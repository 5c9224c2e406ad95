"""Restore obfuscated words such as ``1d10t``, ``i d i o t`` and ``idiooot``.

Obfuscation is modelled as a noisy channel that can substitute homoglyphs, insert separators between
letters and repeat letters. Each run of identical characters in a suspicious span has several
candidate decodings, which form a lattice. The Viterbi algorithm finds the most probable path under
the combined channel model and character language model.

Homoglyphs, spaced-out words and tripled letters are detected by regex. Doubled letters and single
spaces, as in ``stuupid`` and ``stu pid``, also occur in normal text, so the language model scores
each occurrence and flags the words containing improbable ones.
"""

import heapq
import string
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit

from cohortlens.llm.arrays import to_python_list, iter_chunk_slices
from cohortlens.llm.character_model import (
    BOUNDARY,
    NGRAM_ORDER,
    CharacterModel,
    char_to_symbol,
    symbol_table,
)

# Maps each leetspeak character to the letters it can represent. An asterisk masks a vowel.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "*": "aeiou",
}
SEPARATORS = " \t\n.,_-*"

# Channel log probabilities, in order: a homoglyph substituted for a letter, a homoglyph used
# literally next to letters, an inserted separator, and a repeated letter.
_SWAPPED = -2.0
_LITERAL = -4.0
_SPACED = -1.5
_STRETCHED = -2.5
# Prior log probability that normal-looking words are obfuscated.
_SUBSTITUTION_LOG_PROB = -6.0
_BEAM_WIDTH = 32
_REMEMBERED_STRETCHES = 1 << 15
_REMEMBERED_LENGTH = 256

_HOMOGLYPH_PATTERN = f"[{''.join(HOMOGLYPHS)}]"
_GLYPH = rf"[\pL{_HOMOGLYPH_PATTERN[1:]}"
_NO_GLYPH = rf"[^\pL{_HOMOGLYPH_PATTERN[1:]}"
_TRIPLE_LETTER_PATTERN = "|".join(
    letter * 3 for letter in string.ascii_lowercase + "àâäáçèéêëíîïñóôöùúûüß"
)
_OBFUSCATED_WORD_PATTERN = rf"{_GLYPH}*(?:\pL{_HOMOGLYPH_PATTERN}|{_HOMOGLYPH_PATTERN}\pL|\pL[._-]\pL|{_TRIPLE_LETTER_PATTERN})(?:[._-]?{_GLYPH})*"
_SPACED_LETTERS_PATTERN = (
    rf"(?:^|{_NO_GLYPH}){_GLYPH}(?:[\s.,_-]{{1,3}}{_GLYPH}){{2,}}(?:{_NO_GLYPH}|$)"
)
_SPAN_DELIMITER = "\x01"


def deobfuscate(text: Column, model: CharacterModel) -> Column:
    """Lowercase the text and restore obfuscated words. Null becomes an empty string."""

    @arrow_udf("string")
    def restore_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        deobfuscator = Deobfuscator(model)
        return (
            deobfuscator(texts[chunk])
            for texts in batches
            for chunk in iter_chunk_slices(texts)
        )

    return restore_texts(coalesce(text, lit("")))


class Deobfuscator:
    """Deobfuscates Arrow string arrays within a task. Unambiguous spans are not decoded."""

    def __init__(self, model: CharacterModel):
        self._model = model
        self._viterbi = partial(viterbi, model=model)
        self._remembered = lru_cache(_REMEMBERED_STRETCHES)(self._viterbi)

    def __call__(self, texts: pa.Array) -> pa.Array:
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), rf"[\p{{Cf}}{_SPAN_DELIMITER}]", ""
        )
        suspicious_pattern = f"{_SPACED_LETTERS_PATTERN}|{_OBFUSCATED_WORD_PATTERN}"
        delimited = pc.replace_substring_regex(
            normalized, suspicious_pattern, rf"{_SPAN_DELIMITER}\0{_SPAN_DELIMITER}"
        )
        joined = "".join(
            self._join(text.split(_SPAN_DELIMITER)) + _SPAN_DELIMITER
            for text in to_python_list(delimited)
        )
        offsets = [0, *_find_improbable_spans(joined, self._model), len(joined)]
        restored = self._join([joined[start:end] for start, end in pairwise(offsets)])
        return pa.array(restored.split(_SPAN_DELIMITER)[:-1], pa.string())

    def _join(self, spans: list[str]) -> str:
        """Decode the suspicious (odd-indexed) spans and concatenate all spans."""
        spans[1::2] = map(self._decode, spans[1::2])
        return "".join(spans)

    def _decode(self, stretch: str) -> str:
        return (
            self._remembered if len(stretch) <= _REMEMBERED_LENGTH else self._viterbi
        )(stretch)


def _find_improbable_spans(text: str, model: CharacterModel) -> list[int]:
    """Find words that are more probable with a doubled letter or a space removed.

    Each candidate deletion is scored alone, and jointly with the next one if both fit in one
    n-gram. Returns a flat list of alternating start and end offsets.
    """
    padding = _SPAN_DELIMITER * 2 * NGRAM_ORDER
    code_points = np.frombuffer(f"{padding}{text}{padding}".encode("utf-32-le"), "<u4")
    symbols = symbol_table()[code_points]
    is_letter = symbols != BOUNDARY
    is_doubled = is_letter[1:-1] & (code_points[1:-1] == code_points[:-2])
    is_inner_space = (code_points[1:-1] == ord(" ")) & is_letter[:-2] & is_letter[2:]
    positions = np.flatnonzero(is_doubled | is_inner_space) + 1
    channel_scores = np.where(is_letter[positions], _STRETCHED, _SPACED)

    is_improbable = (
        _compute_deletion_gain(symbols, positions, (0,), model)
        + channel_scores
        + _SUBSTITUTION_LOG_PROB
        > 0
    )
    distances = np.diff(positions)
    for distance in range(1, NGRAM_ORDER):
        pair_starts = np.flatnonzero(distances == distance)
        gain = _compute_deletion_gain(
            symbols, positions[pair_starts], (0, distance), model
        )
        pair_starts = pair_starts[
            gain
            + channel_scores[pair_starts]
            + channel_scores[pair_starts + 1]
            + _SUBSTITUTION_LOG_PROB
            > 0
        ]
        is_improbable[pair_starts] = is_improbable[pair_starts + 1] = True

    positions = positions[is_improbable]
    is_letter[positions] = True
    boundaries = np.flatnonzero(~is_letter)
    end_indices = np.unique(boundaries.searchsorted(positions))
    return (
        np.column_stack(
            [boundaries[end_indices - 1] + 1, boundaries[end_indices]]
        ).ravel()
        - len(padding)
    ).tolist()


def _compute_deletion_gain(
    symbols: np.ndarray,
    positions: np.ndarray,
    deleted_offsets: tuple[int, ...],
    model: CharacterModel,
) -> np.ndarray:
    """Return the log probability gain at each position from deleting symbols at the given offsets."""
    context = (symbols[positions + offset] for offset in range(1 - NGRAM_ORDER, 0))
    histories, _ = model.extend_each(np.zeros(len(positions), np.int32), context)
    observed = [
        symbols[positions + offset]
        for offset in range(deleted_offsets[-1] + NGRAM_ORDER)
    ]
    corrected = [
        symbol
        for offset, symbol in enumerate(observed)
        if offset not in deleted_offsets
    ]
    return (
        model.extend_each(histories, corrected)[1]
        - model.extend_each(histories, observed)[1]
    )


def viterbi(stretch: str, model: CharacterModel) -> str:
    """Return the most probable decoding of a lowercase span aligned to word boundaries."""
    # Maps each language model history to its best score and path, stored as nested backpointers.
    beam = {0: (0.0, None)}
    for candidates in build_lattice(stretch):
        next_beam = {}
        for history, (score, path) in beam.items():
            for text, symbols, channel_score in candidates:
                next_history, lm_score = model.extend(history, symbols)
                total_score = score + channel_score + lm_score
                if (
                    next_history not in next_beam
                    or total_score > next_beam[next_history][0]
                ):
                    next_beam[next_history] = total_score, (path, text)
        beam = dict(
            heapq.nlargest(
                _BEAM_WIDTH, next_beam.items(), key=lambda state: state[1][0]
            )
        )
    segments, path = [], beam[0][1]
    while path:
        path, text = path
        segments.append(text)
    return "".join(reversed(segments))


def build_lattice(stretch: str) -> Iterator[list[tuple[str, tuple[int, ...], float]]]:
    """Yield the ``(text, symbols, channel log probability)`` candidates for each character run."""
    for character, run in groupby(stretch):
        run_length = len(list(run))
        if character.isalpha():
            yield _get_letter_candidates(character, run_length, 0.0)
            continue
        candidates = [
            (character * run_length, (BOUNDARY,), _LITERAL * (character in HOMOGLYPHS))
        ]
        if character in SEPARATORS:
            candidates.append(("", (), _SPACED))
        for letter in HOMOGLYPHS.get(character, ""):
            candidates += _get_letter_candidates(letter, run_length, _SWAPPED)
        yield candidates
    yield [("", (BOUNDARY,), 0.0)]


def _get_letter_candidates(
    letter: str, run_length: int, channel_score: float
) -> list[tuple[str, tuple, float]]:
    return [
        (
            letter * length,
            (char_to_symbol(letter),) * length,
            channel_score + _STRETCHED * (length < run_length),
        )
        for length in range(1, min(run_length, 3) + 1)
    ]
