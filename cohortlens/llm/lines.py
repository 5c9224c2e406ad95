"""Helpers for hashing document lines into narrow rows, finding frequent lines and removing them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count_distinct,
    length,
    lower,
    posexplode,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from cohortlens.llm.documents import (
    select_texts_with_id,
    remove_array_ranges,
    text_or_empty,
    without_blanks,
)
from cohortlens.llm.steps import join_with_skew_handling, checkpoint_and_cleanup


def hash_lines(docs: DataFrame, host: Column) -> DataFrame:
    """Explode documents with a non-null ID into one hashed row per line and checkpoint the result.

    ``host`` and ``version`` are hashes of the document's host and full text. ``line`` is a hash
    that ignores case and whitespace, and is null for a blank line. ``position`` is 0-based and
    ``n_chars`` excludes whitespace. An empty text yields one blank line.
    """
    pages = select_texts_with_id(
        docs, xxhash64(host).alias("host"), xxhash64(text_or_empty()).alias("version")
    )
    page_cols = ["doc_id", "host", "version"]
    lines = pages.select(
        *page_cols, posexplode(split("text", "\n")).alias("position", "raw")
    )
    lines = lines.select(
        *page_cols, "position", without_blanks(col("raw")).alias("bare")
    )
    line_hash = when(col("bare") != "", xxhash64(lower("bare")))
    return checkpoint_and_cleanup(
        lines.select(
            *page_cols,
            "position",
            line_hash.alias("line"),
            length("bare").alias("n_chars")
        )
    )


def find_frequent_lines(
    lines: DataFrame,
    page_col: str,
    max_count: int,
    max_ratio: float,
    short_chars: int | None = None,
) -> DataFrame:
    """Return (``host``, ``line``) pairs above both ``max_count`` and ``max_ratio`` of a host's pages.

    If ``short_chars`` is set, lines with more characters than that only need to exceed the count.
    Pages are counted as distinct values of ``page_col``. All counts use map-side partial
    aggregation, so a large host or a line that appears on every page does not cause task skew.
    """
    page_count = count_distinct(page_col)
    host_totals = (
        lines.filter("position = 0").groupBy("host").agg(page_count.alias("host_pages"))
    )
    line_counts = (
        lines.filter("line IS NOT NULL")
        .groupBy("host", "line")
        .agg(page_count.alias("pages"), F.min("n_chars").alias("n_chars"))
    )
    candidates = join_with_skew_handling(
        line_counts.filter(col("pages") > max_count), host_totals, ["host"]
    )
    is_frequent = col("pages") / col("host_pages") > max_ratio
    if short_chars is not None:
        is_frequent |= col("n_chars") > short_chars
    return candidates.filter(is_frequent).select("host", "line")


def locate_lines(lines: DataFrame, lines_to_remove: DataFrame) -> DataFrame:
    """Return ``removed_lines`` (positions) and ``removed_chars`` for each document with a match."""
    return (
        join_with_skew_handling(lines, lines_to_remove, ["host", "line"])
        .groupBy("doc_id")
        .agg(
            sort_array(collect_list("position")).alias("removed_lines"),
            F.sum("n_chars").alias("removed_chars"),
        )
    )


def remove_lines(text: Column, positions: Column) -> Column:
    """Remove the lines at ``positions``, which must be sorted in ascending order."""
    ends = transform(positions, lambda position: position + 1)
    return array_join(remove_array_ranges(split(text, "\n"), positions, ends), "\n")
