from functools import partial

import pyarrow as pa
import pytest

from cohortlens.llm import substring_dedup
from cohortlens.llm.records import Exchange
from cohortlens.llm.substring_dedup import (
    find_repeated_passages,
    remove_repeated_passages,
)
from tests.llm import plain
from tests.llm.corpora import (
    documents,
    random_words,
    random_sentence,
    table,
    with_conflicting_columns,
)
from tests.support import collect_rows


def spans(df) -> dict[int, list[tuple[int, int]]]:
    return {
        row.doc_id: list(map(tuple, row.spans)) for row in df.collect() if row.spans
    }


def test_finds_min_length_repeats_at_every_offset_and_ignores_shorter_ones(spark):
    texts, expected = {}, {}
    for case, (offset, length) in enumerate(
        (a, b) for a in range(15) for b in (12, 13)
    ):
        passage = [f"p{case}-{i}" for i in range(length)]
        prefix = [f"a{case}-{i}" for i in range(offset)]
        suffix = ["end"] * (offset % 2)
        texts[case] = " ".join(prefix + passage + suffix)
        texts[100 + case] = " ".join(
            [f"b{case}-{i}" for i in range(case % 5)] + passage
        )
        if length == 13:
            expected[100 + case] = [(case % 5, case % 5 + 13)]
    assert spans(find_repeated_passages(table(spark, documents(texts), 7))) == expected


def test_matches_windows_against_original_text_and_keeps_intra_document_repeats(spark):
    first = random_sentence(1, 20)
    second = random_sentence(2, 10)
    self_repeated = random_sentence(3, 15)
    overlap = " ".join(first.split()[-3:])
    texts = [
        first,
        f"{first} {second}",
        f"x {overlap} {second}",
        f"{self_repeated} {self_repeated}",
    ]
    result_df = find_repeated_passages(table(spark, documents(texts)))
    assert spans(result_df) == {1: [(0, 20)], 2: [(1, 14)]}


@pytest.mark.parametrize(
    ("min_words", "partitions"), [(13, 1), (13, 9), (8, 4), (1, 2)]
)
def test_small_vocabulary_matches_reference_implementation(
    spark, min_words, partitions
):
    """With a two-word vocabulary, every block has many duplicates in different contexts."""
    docs = documents(
        [" ".join(random_words(seed, seed % 70, vocabulary=2)) for seed in range(140)]
    )
    result_df = find_repeated_passages(table(spark, docs, partitions), min_words)
    remaining_words = {row.doc_id: plain.words(row.text) for row in result_df.collect()}
    assert remaining_words == plain.deduplicate_passage_words(docs, min_words)


def test_multi_stage_shuffle_matches_reference_implementation(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "_BYTES_PER_BUCKET", 500)
    monkeypatch.setattr(substring_dedup, "Exchange", partial(Exchange, fan_out=4))
    docs = documents(
        [" ".join(random_words(seed, 60, vocabulary=2)) for seed in range(100)]
    )
    result_df = find_repeated_passages(table(spark, docs, 8))
    assert {
        row.doc_id: plain.words(row.text) for row in result_df.collect()
    } == plain.deduplicate_passage_words(docs)


def test_passage_removal_preserves_other_whitespace_rows_and_columns(spark):
    passage = random_sentence(4, 14)
    text_with_passage = f" Title\n\n{passage}\nlast\tline\n"
    texts = {1: passage, 2: text_with_passage, 3: passage, 4: None, None: passage}
    input_df = with_conflicting_columns(table(spark, documents(texts)))
    deduped_df = remove_repeated_passages(input_df)
    assert deduped_df.dtypes == input_df.dtypes
    actual = {
        row["doc_id"]: (row["text"], row["n_chars"]) for row in collect_rows(deduped_df)
    }
    expected_texts = texts | {2: " Title\n\nlast\tline\n", 3: ""}
    assert actual == {
        doc_id: (text, len(text or "")) for doc_id, text in expected_texts.items()
    }


def test_passage_shared_by_all_documents_does_not_skew_buckets():
    batch = pa.record_batch(
        {
            "doc_id": range(5000),
            "text": [random_sentence(5, 13)] * 5000,
            "positions": [[0]] * 5000,
        }
    )
    probes = substring_dedup._build_probe_records(
        7, batch, Exchange(substring_dedup._PROBE_FIELDS, 100)
    )
    extensions = substring_dedup._build_extension_records(
        7, 13, batch, Exchange(substring_dedup._EXTENSION_FIELDS, 100)
    )
    for packed in (probes, extensions):
        bucket_sizes = list(map(len, packed["records"].to_pylist()))
        assert max(bucket_sizes) < 0.02 * sum(bucket_sizes)
