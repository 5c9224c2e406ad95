"""Jobs that run the corpus operators on a data directory with production settings.

The directory contains ``documents.parquet`` (doc_id, text, source), ``labels.parquet``
(doc_id, toxic) and ``pages.parquet`` (page_id, url, html). Each job reports on every row of its
input table. Large outputs are reported as digests, which can be compared across runs or tools.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from cohortlens.llm import byte_bpe
from cohortlens.llm.documents import deduplicate_by_doc_id, text_or_empty, extract_words
from cohortlens.llm.exact_dedup import IGNORE_WHITESPACE_RULE, find_exact_duplicates
from cohortlens.llm.line_dedup import find_boilerplate
from cohortlens.llm.minmax_hash import SimilarityConfig
from cohortlens.llm.near_dedup import find_near_duplicates
from cohortlens.llm.packing import pack_sequences
from cohortlens.llm.quality import assess_quality
from cohortlens.llm.substring_dedup import find_repeated_passages
from cohortlens.llm.token_files import TokenLayout, read_token_files, write_token_files
from cohortlens.llm.tokenizing import TextTokenizer, count_tokens
from cohortlens.llm.toxicity import fit_toxicity_model
from cohortlens.llm.vocabularies import resolve_vocabulary_path
from cohortlens.llm.warc import read_archives, write_archives
from cohortlens.sources.workspace import new_scratch_path

WORD_VOCABULARY_FILE = "word_bpe_49k.json"
BYTE_VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
EOS_TOKEN_ID = 2


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def load_word_tokenizer(tokenizer_dir: str | None = None) -> TextTokenizer:
    """Load the tokenizer used for sequence lengths and token export. It discards whitespace."""
    return TextTokenizer.from_file(
        resolve_vocabulary_path(WORD_VOCABULARY_FILE, tokenizer_dir), by_word=True
    )


def _count_packed_tokens(ids_col: str) -> Column:
    return (octet_length(ids_col) / 4).cast("long").alias("n_tokens")


def score_toxicity(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Score every document for toxicity. A third of the labels are ``held_out`` as a test set."""
    docs = read_corpus_table(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    model = fit_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    score = model.score(text_or_empty())
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def export_token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset and checksum."""
    output_path = output_dir or new_scratch_path(spark, "tokens")
    docs = read_corpus_table(spark, data_dir)
    write_token_files(
        docs, output_path, load_word_tokenizer(tokenizer_dir), TokenLayout(EOS_TOKEN_ID)
    )
    stored = read_token_files(spark, output_path, as_bytes=True)
    return stored.select(
        "doc_id", "start", _count_packed_tokens("ids"), crc32("ids").alias("ids_crc32")
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives, then read back each page's record metadata."""
    output_path = output_dir or new_scratch_path(spark, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), output_path)
    return read_archives(spark, output_path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "file"
    )


def dedup_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document repeats from earlier documents and hash the remaining words."""
    deduplicated = find_repeated_passages(read_corpus_table(spark, data_dir))
    n_removed = aggregate(
        "spans", lit(0), lambda total, span: total + span.end - span.start
    )
    remaining_words = deduplicated.select(
        "doc_id",
        n_removed.cast("long").alias("n_removed"),
        extract_words(col("text")).alias("words"),
    )
    return remaining_words.select(
        "doc_id",
        (size("words") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(array_join("words", " "), 256).alias("kept_sha256"),
    )


def dedup_near_copies(
    spark: SparkSession, data_dir: str, shingle_words: int = 2
) -> DataFrame:
    """Cluster documents whose word shingles have a Jaccard similarity of at least 0.8."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir), SimilarityConfig(shingle_words)
    )


def pack_corpus(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Plan the training sequences for the corpus using ``pack_documents``."""
    return pack_documents(
        read_corpus_table(spark, data_dir), load_word_tokenizer(tokenizer_dir)
    )


def pack_documents(docs: DataFrame, tokenizer: TextTokenizer) -> DataFrame:
    """Pack each document's tokens plus an EOS token, so even a null text occupies one position."""
    n_tokens = count_tokens(text_or_empty(), tokenizer) + 1
    return pack_sequences(
        deduplicate_by_doc_id(docs).select("doc_id", n_tokens.alias("n_tokens"))
    )


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines from every document."""
    return find_boilerplate(read_corpus_table(spark, data_dir), col("source"))


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for every document and flag whether it passes the quality rules."""
    return assess_quality(read_corpus_table(spark, data_dir), col("source"))


def round_trip_byte_bpe(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests of its token IDs and decoded bytes."""
    path = resolve_vocabulary_path(BYTE_VOCABULARY_FILE, tokenizer_dir)
    vocabulary = byte_bpe.RankedVocabulary.from_file(path)
    round_trip_result = byte_bpe.round_trip(text_or_empty(), vocabulary).alias("coded")
    return (
        read_corpus_table(spark, data_dir)
        .select("doc_id", round_trip_result)
        .select(
            "doc_id",
            _count_packed_tokens("coded.ids"),
            sha2("coded.ids", 256).alias("ids_sha256"),
            sha2("coded.decoded", 256).alias("decoded_sha256"),
        )
    )


def dedup_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical apart from whitespace and report which one to keep."""
    duplicates = find_exact_duplicates(
        read_corpus_table(spark, data_dir), IGNORE_WHITESPACE_RULE
    )
    return duplicates.withColumnRenamed("content_sha256", "text_sha256")
