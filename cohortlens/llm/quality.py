"""Quality filters that reject documents that are too short, repetitive or mostly boilerplate.

Only built-in Spark expressions are used, so no row leaves the JVM.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_size,
    coalesce,
    col,
    get,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cohortlens.llm.documents import (
    WORD_PATTERN,
    apply_text_edits,
    bind_once,
    deduplicate_by_doc_id,
    text_or_empty,
    without_blanks,
    exclude_documents,
    extract_words,
)
from cohortlens.llm.lines import (
    find_frequent_lines,
    hash_lines,
    locate_lines,
    remove_lines,
)
from cohortlens.llm.steps import checkpoint_and_cleanup

SYMBOL_PATTERN = "[#*$%&|<>]"


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. A value exactly at its threshold passes.

    Base rules: a document needs at least ``min_words`` words, and at most ``max_repeat_percent`` of
    them may fall in n-grams of ``repeat_window`` words that occur more than once in the document.

    A line is removed as boilerplate if it appears in more than ``max_line_documents`` distinct
    documents of a host, regardless of the host's size. Lines with at most ``short_line_chars``
    non-whitespace characters, such as "Yes.", recur by chance, so they must also appear in more than
    ``max_line_share`` of the host's documents. Identical texts count as one document, so a heavily
    duplicated text is left for deduplication, which keeps one copy.

    A document that had lines removed is flagged ``depleted`` if fewer than ``min_remaining_chars``
    of its word characters remain, or less than ``min_remaining_percent`` of them.
    """

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    max_line_documents: int = 5
    max_line_share: float = 0.01
    min_remaining_chars: int = 30
    min_remaining_percent: int = 20
    short_line_chars: int = 7


def assess_quality(
    docs_df: DataFrame, host: Column, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return per-document metrics, ``base_failed``, ``kept``, ``n_removed_lines`` and ``depleted``.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines that contain
    a word and duplicate an earlier line) and ``n_repeat_words``, all computed on the original text.
    Null and empty texts score 0 and fail. Documents with a null host are grouped as one host. Rows
    are deduplicated by id, and rows with a null id are checked against the base rules only.
    """
    docs_df = deduplicate_by_doc_id(docs_df)
    text = text_or_empty()
    metrics = {
        "n_words": size("words"),
        "word_chars": length(without_blanks(text)),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_dup_lines": _count_duplicate_lines(text),
        "n_repeat_words": _count_repeated_words(col("words"), rules.repeat_window),
    }
    metrics_df = docs_df.select(
        "doc_id", "text", extract_words(text).alias("words")
    ).select(
        "doc_id", *(value.cast("long").alias(name) for name, value in metrics.items())
    )
    base_failed = _fails_base_rules(col("n_words"), col("n_repeat_words"), rules)
    is_depleted = coalesce("depleted", lit(False))
    return metrics_df.join(
        _find_removed_lines(docs_df, host, rules), "doc_id", "left"
    ).select(
        "doc_id",
        *metrics,
        base_failed.alias("base_failed"),
        (~base_failed & ~is_depleted).alias("kept"),
        coalesce(array_size("removed_lines"), lit(0))
        .cast("long")
        .alias("n_removed_lines"),
        is_depleted.alias("depleted"),
    )


def filter_quality(
    docs_df: DataFrame, host: Column, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return documents that pass ``assess_quality``, with all columns and boilerplate removed."""
    docs_df = deduplicate_by_doc_id(docs_df)
    removals_df = _find_removed_lines(docs_df, host, rules)
    base_failed = bind_once(
        extract_words(text_or_empty()),
        lambda words: _fails_base_rules(
            size(words), _count_repeated_words(words, rules.repeat_window), rules
        ),
    )
    valid_df = exclude_documents(
        docs_df.filter(~base_failed), removals_df.filter("depleted")
    )
    return apply_text_edits(
        valid_df,
        removals_df,
        lambda text, edit: remove_lines(text, edit["removed_lines"]),
    )


def _fails_base_rules(
    n_words: Column, n_repeat_words: Column, rules: QualityRules
) -> Column:
    is_repetitive = 100 * n_repeat_words > rules.max_repeat_percent * n_words.cast(
        "long"
    )
    return (n_words < rules.min_words) | is_repetitive


def _find_removed_lines(
    docs_df: DataFrame, host: Column, rules: QualityRules
) -> DataFrame:
    """Return ``removed_lines`` and ``depleted`` for each document that has boilerplate lines."""
    lines_df = hash_lines(docs_df, host)
    frequent_lines_df = find_frequent_lines(
        lines_df,
        "version",
        rules.max_line_documents,
        rules.max_line_share,
        rules.short_line_chars,
    )
    char_counts_df = lines_df.groupBy("doc_id").agg(F.sum("n_chars").alias("n_chars"))
    remaining_chars = col("n_chars") - col("removed_chars")
    is_depleted = (remaining_chars < rules.min_remaining_chars) | (
        100 * remaining_chars < rules.min_remaining_percent * col("n_chars")
    )
    removals_df = locate_lines(lines_df, frequent_lines_df).join(
        char_counts_df, "doc_id"
    )
    return checkpoint_and_cleanup(
        removals_df.select("doc_id", "removed_lines", is_depleted.alias("depleted"))
    )


def _count_duplicate_lines(text: Column) -> Column:
    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return bind_once(
        lines_with_words, lambda lines: size(lines) - size(array_distinct(lines))
    )


def _count_repeated_words(words: Column, width: int) -> Column:
    """Count the words covered by repeated n-grams, which are compared by 64-bit hash."""

    def hash_ngram(start: Column) -> Column:
        return xxhash64(*(get(words, start + offset) for offset in range(width)))

    def count_covered_words(ngram_hashes: Column) -> Column:
        has_repeat = size(array_distinct(ngram_hashes)) < size(ngram_hashes)
        return when(
            has_repeat,
            bind_once(
                _find_duplicate_positions(ngram_hashes),
                lambda starts: _count_covered_positions(starts, width),
            ),
        )

    ngram_hashes = transform(sequence(lit(0), size(words) - width), hash_ngram)
    return coalesce(
        when(size(words) > width, bind_once(ngram_hashes, count_covered_words)), lit(0)
    ).cast("long")


def _find_duplicate_positions(values: Column) -> Column:
    """Return the ascending indices of duplicate values, found by sorting and comparing neighbours."""

    def find_adjacent_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            prev_value, next_value = (
                get(sorted_items, index + offset)["value"] for offset in (-1, 1)
            )
            return (item["value"] == prev_value) | (item["value"] == next_value)

        return sort_array(F.filter(sorted_items, is_duplicate)["place"])

    indexed_values = transform(
        values, lambda value, i: struct(value.alias("value"), i.alias("place"))
    )
    return bind_once(sort_array(indexed_values), find_adjacent_duplicates)


def _count_covered_positions(starts: Column, width: int) -> Column:
    """Return the size of the union of the windows at ``starts``, which must be ascending."""
    increments = transform(
        starts, lambda start, i: least(lit(width), get(starts, i + 1) - start)
    )
    return aggregate(increments, lit(0), lambda total, count: total + count)
