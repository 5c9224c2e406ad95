"""Toxicity scoring on deobfuscated text.

A few words can make a text toxic regardless of its length, so the classifier is a noisy-OR model:
each distinct deobfuscated word that equals or starts with a *cue* makes the text toxic with that
cue's probability. Cues and probabilities are learned from labelled documents in any language.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    sha2,
    unhex,
    xxhash64,
)

from cohortlens.llm.arrays import (
    to_python_list,
    split_batches,
    iter_chunk_slices,
    build_list_array,
    mix_hash64,
    sorted_unique,
    split_words,
)
from cohortlens.llm.character_model import CharacterModel, fit_character_model
from cohortlens.llm.deobfuscation import Deobfuscator, deobfuscate
from cohortlens.llm.documents import select_texts_with_id, deduplicate_by_doc_id
from cohortlens.llm.steps import checkpoint_and_cleanup

_STEM_LENGTHS = (4, 5, 6, 7)
# A cue is assumed to be this many times rarer in clean text than an ordinary word.
_CLEAN_RARITY_FACTOR = 50
_EM_ITERATIONS = 200


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training parameters. At most ``max_examples`` distinct texts are used, sampled by hash.

    A word or stem is a candidate if its counts are more likely for a cue than for an ordinary
    word, and every candidate is fitted. ``discount`` is subtracted from the number of examples a
    cue explains, which prunes candidates that merely co-occur with real cues. A candidate whose
    log-likelihood ratio is below ``full_evidence`` gets a proportional extra penalty of up to
    ``weak_discount``, so incidental words from a single toxic text stay weak. Candidates that
    always co-occur, such as a word and its stems, share that penalty.
    """

    max_examples: int = 100_000
    full_evidence: float = 9.0
    discount: float = 0.01
    weak_discount: float = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted noisy-OR toxicity classifier.

    ``strengths[i]`` is the probability that ``cues[i]`` makes a text toxic, and ``leak`` is the
    probability that a text with no cues is toxic. A cue with a trailing space matches a whole
    word; any other cue matches a word prefix.
    """

    spelling: CharacterModel
    cues: tuple[str, ...]
    strengths: np.ndarray
    leak: float

    def score(self, text: Column) -> Column:
        """Return the probability that a text is toxic. Null and empty texts score ``leak``."""
        cues = pa.array(self.cues, pa.string())
        log_clean_probs = np.log1p(-self.strengths)

        @arrow_udf("double")
        def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            deobfuscator = Deobfuscator(self.spelling)
            for texts in (
                batch[chunk] for batch in batches for chunk in iter_chunk_slices(batch)
            ):
                row_ids, cue_ids = _find_cues(deobfuscator(texts), cues)
                log_sums = np.bincount(row_ids, log_clean_probs[cue_ids], len(texts))
                yield pa.array(1 - (1 - self.leak) * np.exp(log_sums))

        # Mark the UDF nondeterministic so Spark does not re-evaluate it for each use of the score.
        return score_texts.asNondeterministic()(coalesce(text, lit("")))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Fit the character model on all texts, and cues on those with a ``toxic`` label.

    Labels are joined on ``doc_id``. Values other than 0 and 1 are ignored, and the maximum is used
    if an id has several. Duplicate texts form one example, which is toxic if at least half of its
    labelled copies are. Without labels there are no cues and every text scores 0.5.
    """
    character_model = fit_character_model(docs)
    examples = _sample_training_examples(docs, labels, config.max_examples)
    deobfuscated = checkpoint_and_cleanup(
        examples.withColumn("text", deobfuscate(col("text"), character_model))
    )
    cues, evidence = _select_candidate_cues(deobfuscated)
    strengths, leak = _fit_noisy_or(
        _count_cue_patterns(deobfuscated, cues), evidence, config
    )
    nonzero_ids = np.flatnonzero(strengths)
    return ToxicityModel(
        character_model,
        tuple(cues[i] for i in nonzero_ids),
        strengths[nonzero_ids],
        leak,
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    toxic = col("toxic").try_cast("int")
    valid_labels = labels.filter(toxic.isin(0, 1) & col("doc_id").isNotNull())
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max(toxic).alias("toxic"))
    texts = select_texts_with_id(deduplicate_by_doc_id(docs))
    deduplicated = (
        texts.select("doc_id", unhex(sha2("text", 256)).alias("content"))
        .join(doc_labels, "doc_id")
        .groupBy("content")
        .agg(
            F.min("doc_id").alias("doc_id"),
            (avg("toxic") >= 0.5).cast("int").alias("toxic"),
        )
    )
    # Checkpoint first so the corpus scan does not count towards the broadcast timeout.
    sampled = (
        checkpoint_and_cleanup(deduplicated.drop("content"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    return texts.join(broadcast(sampled), "doc_id").select("text", "toxic")


def _extract_word_forms(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, list[pa.Array]]:
    """Return distinct (row index, word index) pairs as two arrays, plus the forms of each word.

    The first form is the whole word. The others are its stems, null if the word is too short.
    """
    # Once non-ASCII non-letters are removed, every remaining non-ASCII byte is part of a letter.
    translation_table = bytes(
        byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
    )
    texts = pc.replace_substring_regex(texts, r"[^\pL\pM\x00-\x7F]", " ").cast(
        pa.binary()
    )
    letters_only = pa.array(
        [text.translate(translation_table) for text in to_python_list(texts)],
        pa.binary(),
    )
    offsets, words = split_words(letters_only.view(pa.string()))
    row_ids = np.repeat(np.arange(len(texts)), np.diff(offsets))
    pairs = sorted_unique(row_ids << 32 | words.indices.to_numpy())

    def extract_stems(length: int) -> pa.Array:
        long_enough = pc.greater_equal(pc.utf8_length(words.dictionary), length)
        return pc.if_else(
            long_enough, pc.utf8_slice_codeunits(words.dictionary, 0, length), None
        )

    whole_words = pc.binary_join_element_wise(words.dictionary, "", " ")
    return (
        pairs >> 32,
        pairs & 0xFFFFFFFF,
        [whole_words, *map(extract_stems, _STEM_LENGTHS)],
    )


def _find_cues(texts: pa.Array, cues: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted (row index, cue index) pairs, one per distinct word that matches the cue."""
    row_ids, word_ids, forms = _extract_word_forms(texts)
    form_cue_ids = np.array(
        [pc.index_in(form, cues).fill_null(-1).to_numpy() for form in forms]
    )
    has_cue = (form_cue_ids >= 0).any(axis=0)[word_ids]
    cue_ids = form_cue_ids[:, word_ids[has_cue]]
    pairs = np.sort((row_ids[has_cue] << 32 | cue_ids)[cue_ids >= 0])
    return pairs >> 32, pairs & 0xFFFFFFFF


def _count_word_forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        row_ids, word_ids, forms = _extract_word_forms(batch["text"])
        is_toxic = batch["toxic"].to_numpy()[row_ids] == 1
        counts = {
            name: np.tile(
                np.bincount(word_ids[mask], minlength=len(forms[0])), len(forms)
            )
            for name, mask in (("toxic", is_toxic), ("clean", ~is_toxic))
        }
        table = pa.table({"cue": pa.concat_arrays(forms), **counts}).drop_null()
        sums = table.group_by("cue", use_threads=False).aggregate(
            [(n, "sum") for n in counts]
        )
        yield from sums.to_batches()


def _select_candidate_cues(examples: DataFrame) -> tuple[list[str], np.ndarray]:
    """Return the words and stems with a positive cue log-likelihood ratio, and those ratios."""
    chars_by_label = dict(
        examples.groupBy("toxic").agg(F.sum(F.length("text"))).collect()
    )
    clean_fraction = (chars_by_label.get(0, 0) + 1) / (sum(chars_by_label.values()) + 2)
    toxic_log_ratio = math.log(
        (1 - clean_fraction / _CLEAN_RARITY_FACTOR) / (1 - clean_fraction)
    )
    evidence = F.sum("toxic_sum") * toxic_log_ratio - F.sum("clean_sum") * math.log(
        _CLEAN_RARITY_FACTOR
    )
    counts = examples.mapInArrow(
        _count_word_forms, "cue string, toxic_sum long, clean_sum long"
    )
    scored = counts.groupBy("cue").agg(evidence.alias("evidence"))
    candidates = scored.filter("evidence > 0").toArrow().sort_by("cue")
    return candidates["cue"].to_pylist(), candidates["evidence"].to_numpy()


def _count_cue_patterns(examples: DataFrame, cues: list[str]) -> pa.Table:
    """Count the ``toxic`` examples and ``all`` examples for each observed combination of cues."""
    cue_array = pa.array(cues, pa.string())

    def match_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            row_ids, cue_ids = _find_cues(batch["text"], cue_array)
            cue_lists = build_list_array(
                row_ids.searchsorted(np.arange(len(batch) + 1)),
                cue_ids.astype(np.int32),
            )
            yield pa.record_batch({"cues": cue_lists, "toxic": batch["toxic"]})

    matches = examples.mapInArrow(match_cues, "cues array<int>, toxic int")
    patterns = matches.groupBy("cues").agg(
        F.sum("toxic").alias("toxic"), count("*").alias("all")
    )
    return patterns.orderBy("cues").toArrow()


def _fit_noisy_or(
    patterns: pa.Table, evidence: np.ndarray, config: ToxicityTrainingConfig
) -> tuple[np.ndarray, float]:
    """Fit cue strengths and the leak probability by expectation maximization.

    Responsibility for a toxic example is assigned to its cues in proportion to their strengths.
    """
    cue_lists = patterns["cues"].combine_chunks()
    row_ids = cue_lists.value_parent_indices().to_numpy()
    cue_ids = cue_lists.flatten().to_numpy()
    toxic_counts = patterns["toxic"].to_numpy()
    total_counts = patterns["all"].to_numpy()
    n_cues = len(evidence)
    shortfall = np.maximum(1 - evidence / config.full_evidence, 0)
    discounts = (
        config.discount
        + config.weak_discount
        * shortfall
        / _count_equivalent_cues(row_ids, cue_ids, n_cues)
    )
    occurrences = np.bincount(cue_ids, total_counts[row_ids], n_cues)
    strengths, leak = np.full(n_cues, 0.5), 0.5
    for _ in range(_EM_ITERATIONS):
        log_sums = np.bincount(row_ids, np.log1p(-strengths)[cue_ids], len(cue_lists))
        pattern_weights = toxic_counts / (1 - (1 - leak) * np.exp(log_sums))
        expected_counts = strengths * np.bincount(
            cue_ids, pattern_weights[row_ids], n_cues
        )
        strengths = np.maximum(expected_counts - discounts, 0) / (
            occurrences + discounts
        )
        leak = (leak * pattern_weights.sum() + 0.5) / (total_counts.sum() + 1)
    return strengths, float(leak)


def _count_equivalent_cues(
    row_ids: np.ndarray, cue_ids: np.ndarray, n_cues: int
) -> np.ndarray:
    """For each cue, count the cues that occur in exactly the same rows, including itself."""
    signatures = np.zeros(n_cues, np.uint64)
    np.add.at(signatures, cue_ids, mix_hash64(row_ids.astype(np.uint64)))
    _, group_ids, group_sizes = np.unique(
        signatures, return_inverse=True, return_counts=True
    )
    return group_sizes[group_ids]
