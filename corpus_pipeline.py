"""Filter, deduplicate and pack raw documents into a plan of training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns. Null text is treated as empty, rows that share a
``doc_id`` count as one document, rows with a null id are never compared with other rows, and an
empty input produces an empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortlens.llm.exact_dedup import IGNORE_WHITESPACE_RULE, drop_exact_duplicates
from cohortlens.llm.jobs import pack_documents, read_corpus_table, load_word_tokenizer
from cohortlens.llm.near_dedup import drop_near_duplicates
from cohortlens.llm.quality import filter_quality
from cohortlens.llm.substring_dedup import remove_repeated_passages
from cohortlens.sources.workspace import new_scratch_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate; drop empty, short, repetitive and boilerplate-heavy texts."""
    return filter_quality(docs, col("source"))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest (ties go to the smallest id)."""
    return drop_exact_duplicates(docs, IGNORE_WHITESPACE_RULE)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 13 or more words that also occur in a document with a smaller id."""
    return remove_repeated_passages(docs)


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document's tokens, including its EOS token, to training sequences."""
    return pack_documents(docs, load_word_tokenizer())


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage's output is written as Parquet to ``output_dir/STAGE``, which must not exist yet, and
    read back for the next stage. The default is a new directory under ``spark.checkpoint.dir``.
    """
    base_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs
