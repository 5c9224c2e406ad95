"""Exact deduplication: group by a 128-bit hash, then confirm with a byte-for-byte comparison."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    least,
    length,
    lit,
    md5,
    pmod,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from cohortlens.llm.documents import (
    select_texts_with_id,
    deduplicate_by_doc_id,
    text_or_empty,
    without_blanks,
    exclude_documents,
)
from cohortlens.llm.steps import (
    join_with_skew_handling,
    checkpoint_and_cleanup,
    get_shuffle_partitions,
)

_ROWS_PER_SALT = 16


@dataclass(frozen=True)
class ExactDedupRule:
    """Exact deduplication settings. Texts are duplicates if their ``content`` is byte-identical.

    Each duplicate group keeps the text with the highest ``merit``, breaking ties by smallest ID.
    ``fingerprint`` only selects candidates for comparison, so collisions do not affect the result.
    """

    content: Callable[[Column], Column] = lambda text: text
    merit: Callable[[Column], Column] = lambda text: lit(0)
    fingerprint: Callable[[Column], Column] = lambda content: unhex(md5(content))


# Ignore whitespace when comparing, and keep the longest text, which retains the most formatting.
IGNORE_WHITESPACE_RULE = ExactDedupRule(content=without_blanks, merit=length)


def find_exact_duplicates(
    docs: DataFrame, rule: ExactDedupRule = ExactDedupRule()
) -> DataFrame:
    """Assign each document to its group of exact duplicates.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``content_sha256``. Null and empty
    texts are duplicates of each other. Rows are first deduplicated by ``doc_id``. A row with a null
    ID is kept as a singleton group with a null ``keep_id``.
    """
    docs = deduplicate_by_doc_id(docs)
    digests = docs.select(
        "doc_id", sha2(rule.content(text_or_empty()), 256).alias("content_sha256")
    )
    keep_id = coalesce("keep_id", "doc_id")
    return digests.join(_find_duplicate_groups(docs, rule), "doc_id", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        "content_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, rule: ExactDedupRule = ExactDedupRule()
) -> DataFrame:
    """Return the documents that ``find_exact_duplicates`` keeps, with all their columns."""
    docs = deduplicate_by_doc_id(docs)
    return exclude_documents(
        docs, _find_duplicate_groups(docs, rule).filter("doc_id != keep_id")
    )


def _find_duplicate_groups(docs: DataFrame, rule: ExactDedupRule) -> DataFrame:
    """Return ``keep_id`` and ``group_size`` for each document that shares its hash with another.

    Content is compared in two stages so that a huge group never lands in a single task: first
    within each salt bucket of a hash group, then across the buckets' top-ranked documents.
    """
    text = col("text")
    rank = struct((-rule.merit(text)).alias("demerit"), "doc_id")
    contents = select_texts_with_id(docs).select(
        "doc_id", rule.content(text).alias("content"), rank.alias("rank")
    )
    hashes = checkpoint_and_cleanup(
        contents.select("doc_id", rule.fingerprint(col("content")).alias("hash"))
    )

    salted_window = Window.partitionBy("hash", "slice", "content")
    is_leader = col("doc_id") == col("leader")
    salted = checkpoint_and_cleanup(
        contents.join(_salt_hash_groups(hashes), "doc_id")
        .withColumn("leader", F.min("rank").over(salted_window)["doc_id"])
        .withColumn("copies", count("*").over(salted_window))
        .withColumn("content", when(is_leader, col("content")))
    )
    group_window = Window.partitionBy("hash", "content")
    leader_groups = salted.filter(is_leader).select(
        "leader",
        F.min("rank").over(group_window)["doc_id"].alias("keep_id"),
        F.sum("copies").over(group_window).alias("group_size"),
    )
    return (
        salted.select("doc_id", "leader").join(leader_groups, "leader").drop("leader")
    )


def _salt_hash_groups(hashes: DataFrame) -> DataFrame:
    """Add a salt (``slice``) to documents that share a hash, using more salts for larger groups."""
    duplicate_hashes = hashes.groupBy("hash").count().filter("count > 1")
    max_salts = lit(get_shuffle_partitions(hashes.sparkSession))
    n_salts = least(ceil(col("count") / _ROWS_PER_SALT), max_salts)
    return join_with_skew_handling(hashes, duplicate_hashes, ["hash"]).select(
        "doc_id", "hash", pmod(xxhash64("doc_id"), n_salts).alias("slice")
    )
