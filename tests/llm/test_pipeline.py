from collections import Counter

import corpus_pipeline
from tests.llm import corpora, plain
from tests.llm.corpora import documents, random_words, random_sentence, mutate_words
from tests.support import collect_rows


def run(spark, data_dir: str, output_dir) -> dict[str, list[dict]]:
    corpus_pipeline.run(spark, data_dir, str(output_dir))
    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    return {
        name: collect_rows(spark.read.parquet(f"{output_dir}/{name}"))
        for name in stage_names
    }


def test_each_stage_removes_targeted_content_and_preserves_clean_documents(
    spark, tmp_path
):
    base_words = random_words(1, 300)
    passage = random_sentence(2, 60)
    clean_texts = {
        n: f"{random_sentence(n, 40)}\n\n{random_sentence(100 + n, 30)}"
        for n in range(10, 30)
    }
    texts = clean_texts | {
        0: "too short",
        1: "spam and more spam " * 20,
        2: " ".join(base_words),
        3: " ".join(base_words),
        4: " ".join(mutate_words(base_words, 3, 2)),
        5: f"{random_sentence(5, 200)} {passage}",
        6: f"{passage}\n{random_sentence(6, 200)}",
    }
    data_dir = corpora.write_corpus(tmp_path, documents=documents(texts))
    outputs = run(spark, data_dir, tmp_path / "out")
    remaining_dirty_ids = [
        sorted({row["doc_id"] for row in rows} - set(clean_texts))
        for rows in outputs.values()
    ]
    assert remaining_dirty_ids == [
        [2, 3, 4, 5, 6],
        [2, 4, 5, 6],
        [2, 5, 6],
        [2, 5, 6],
        [2, 5, 6],
    ]
    expected_docs = documents(
        clean_texts | {2: texts[2], 5: texts[5], 6: random_sentence(6, 200)}
    )
    assert plain.sort_by_id(outputs["substring_dedup"]) == plain.sort_by_id(
        expected_docs
    )
    token_counts = {
        row["doc_id"]: row["n_tokens"] for row in outputs["best_fit_packing"]
    }
    assert token_counts == {
        row["doc_id"]: row["n_tokens"] for row in plain.token_stream(expected_docs)
    }


def test_handles_edge_cases_duplicates_null_ids_and_conflicting_columns(
    spark, tmp_path
):
    docs = corpora.make_edge_case_documents() * 2 + documents(
        {None: random_sentence(999, 50)}, None
    )
    input_df = corpora.with_conflicting_columns(corpora.table(spark, docs))
    input_df.write.parquet(f"{tmp_path}/documents.parquet")
    *filtered_outputs, packed_rows = run(
        spark, str(tmp_path), tmp_path / "out"
    ).values()
    for stage_rows in filtered_outputs:
        assert list(stage_rows[0]) == input_df.columns
        id_counts = Counter(row["doc_id"] for row in stage_rows)
        assert None in id_counts and max(id_counts.values()) == 1
    assert {row["doc_id"] for row in packed_rows} == set(id_counts)


def test_empty_corpus_produces_empty_outputs(spark, tmp_path):
    assert not any(
        run(spark, corpora.write_corpus(tmp_path), tmp_path / "out").values()
    )
