"""Boilerplate removal: drop lines that appear on too large a fraction of a host's pages."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, size, split, when

from cohortlens.llm.documents import (
    apply_text_edits,
    deduplicate_by_doc_id,
    text_or_empty,
)
from cohortlens.llm.lines import (
    find_frequent_lines,
    hash_lines,
    locate_lines,
    remove_lines,
)


@dataclass(frozen=True)
class BoilerplateRule:
    """A line is boilerplate on a host if more than ``max_ratio`` of the host's pages contain it.

    It must also appear on at least ``min_pages`` pages, or a very small site would lose every line.
    """

    max_ratio: float = 0.02
    min_pages: int = 3


def find_boilerplate(
    docs: DataFrame, host: Column, rule: BoilerplateRule = BoilerplateRule()
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_lines``, 0-based ``removed_lines`` and clean ``text``.

    Lines are split on line feeds and compared ignoring case and whitespace. A line is counted once
    per page, but all of its occurrences are removed. Blank lines and lines exactly at the ratio
    threshold are kept. Empty pages count towards their host's total, and pages with a null host are
    treated as one host. Rows are first deduplicated by ``doc_id``; a row with a null ID keeps all
    its lines.
    """
    docs = deduplicate_by_doc_id(docs)
    pages = docs.select("doc_id", text_or_empty().alias("text"))
    text = col("text")
    removed_lines = col("removed_lines")
    return pages.join(
        _locate_boilerplate_lines(docs, host, rule), "doc_id", "left"
    ).select(
        "doc_id",
        size(split(text, "\n")).cast("long").alias("n_lines"),
        coalesce(removed_lines, array().cast("array<int>")).alias("removed_lines"),
        when(removed_lines.isNull(), text)
        .otherwise(remove_lines(text, removed_lines))
        .alias("text"),
    )


def remove_boilerplate(
    docs: DataFrame, host: Column, rule: BoilerplateRule = BoilerplateRule()
) -> DataFrame:
    """Remove the lines that ``find_boilerplate`` reports, keeping every document and column."""
    docs = deduplicate_by_doc_id(docs)
    edits = _locate_boilerplate_lines(docs, host, rule)
    return apply_text_edits(
        docs, edits, lambda text, edit: remove_lines(text, edit["removed_lines"])
    )


def _locate_boilerplate_lines(
    docs: DataFrame, host: Column, rule: BoilerplateRule
) -> DataFrame:
    lines = hash_lines(docs, host)
    return locate_lines(
        lines, find_frequent_lines(lines, "doc_id", rule.min_pages - 1, rule.max_ratio)
    )
