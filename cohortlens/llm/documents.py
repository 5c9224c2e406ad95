"""Shared document helpers for the corpus operators: ID handling, word splitting and text edits."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    desc,
    flatten,
    lit,
    regexp_extract_all,
    replace,
    row_number,
    size,
    struct,
    to_json,
    transform,
    when,
    zip_with,
)

# ASCII whitespace. A word is a run of non-whitespace characters.
WHITESPACE_CHARS = " \t\n\x0b\x0c\r"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def extract_words(text: Column) -> Column:
    """Split a text into an ordered array of words."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def without_blanks(text: Column) -> Column:
    """Remove all ASCII whitespace from a text."""
    return reduce(lambda acc, char: replace(acc, lit(char)), WHITESPACE_CHARS, text)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, even if ``func`` references it for each array element."""
    return transform(F.array(value), lambda bound_value: func(bound_value))[0]


def remove_array_ranges(items: Column, starts: Column, ends: Column) -> Column:
    """Remove the ``[start, end)`` index ranges from an array. Ranges must be sorted and disjoint."""

    def concat_kept_slices(array: Column) -> Column:
        keep_starts = concat(F.array(lit(0)), ends)
        keep_ends = concat(starts, F.array(size(array)))
        return flatten(
            zip_with(keep_starts, keep_ends, lambda a, b: F.slice(array, a + 1, b - a))
        )

    return bind_once(items, concat_kept_slices)


def get_unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column of ``df``."""
    return "_" * (1 + max(map(len, df.columns)))


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Keep the row whose text sorts last for each ``doc_id``, plus all rows with a null ID.

    IDs are counted first so that the text column is only shuffled when duplicates exist.
    """
    has_id = col("doc_id").isNotNull()
    if not docs.filter(has_id).groupBy("doc_id").count().filter("count > 1").count():
        return docs
    row_num_col = get_unused_column_name(docs)
    id_window = Window.partitionBy("doc_id").orderBy(desc("text"), to_json(struct("*")))
    ranked = docs.filter(has_id).withColumn(row_num_col, row_number().over(id_window))
    return (
        ranked.filter(col(row_num_col) == 1)
        .drop(row_num_col)
        .union(docs.filter(~has_id))
    )


def select_texts_with_id(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, a non-null ``text`` and any extra columns from rows with a non-null ID."""
    docs_with_id = docs.filter(col("doc_id").isNotNull())
    return docs_with_id.select(
        col("doc_id").cast("long"), text_or_empty().alias("text"), *extra_cols
    )


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``excluded_docs`` on ``doc_id``."""
    id_col = get_unused_column_name(docs)
    excluded_ids = excluded_docs.select(col("doc_id").alias(id_col))
    return docs.join(excluded_ids, col("doc_id") == col(id_col), "left_anti")


def apply_text_edits(
    docs: DataFrame, edits: DataFrame, edit_fn: Callable[[Column, Column], Column]
) -> DataFrame:
    """Set ``text`` to ``edit_fn(text, edit_row)`` for each document with a row in ``edits``.

    Other documents are unchanged. An integer ``n_chars`` column is updated to match the new text.
    """
    edit_col = get_unused_column_name(docs)
    edit = col(edit_col)
    edit_structs = edits.select(struct("*").alias(edit_col))
    result = docs.join(edit_structs, col("doc_id") == edit["doc_id"], "left")
    result = result.withColumn(
        "text", when(edit.isNull(), col("text")).otherwise(edit_fn(col("text"), edit))
    )
    length_type = dict(docs.dtypes).get("n_chars")
    if length_type in ("int", "bigint"):
        length = when(edit.isNull(), col("n_chars")).otherwise(F.length("text"))
        result = result.withColumn("n_chars", length.cast(length_type))
    return result.drop(edit_col)
