"""Check corpus jobs against Python and SQL references on edge-case, sample and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import lit

from cohortlens.llm import jobs, jobs_sql
from tests.llm import corpora, plain
from tests.support import (
    assert_same_rows,
    collect_rows,
    sample_dir,
    run_duckdb_query,
    read_table_rows,
)

REFERENCE_IMPLS = {
    jobs.export_token_files: plain.token_stream,
    jobs.archive_pages: plain.archived_pages,
    jobs.dedup_passages: plain.repeated_passages,
    jobs.dedup_near_copies: plain.near_copies,
    jobs.dedup_lines: plain.boilerplate,
    jobs.apply_quality_rules: plain.quality,
    jobs.round_trip_byte_bpe: plain.byte_round_trips,
    jobs.dedup_exact_copies: plain.exact_copies,
}
SQL_BY_JOB = {
    jobs.dedup_passages: jobs_sql.REPEATED_PASSAGES_SQL,
    jobs.dedup_near_copies: jobs_sql.NEAR_DUPLICATES_SQL,
    jobs.dedup_lines: jobs_sql.BOILERPLATE_SQL,
    jobs.apply_quality_rules: jobs_sql.QUALITY_ASSESSMENT_SQL,
    jobs.dedup_exact_copies: jobs_sql.EXACT_DUPLICATES_SQL,
}
JOBS = [*REFERENCE_IMPLS, jobs.score_toxicity, jobs.pack_corpus]


def parametrize_jobs(selected_jobs):
    return pytest.mark.parametrize("job", selected_jobs, ids=lambda job: job.__name__)


def compute_expected_rows(job, data_dir: str) -> list[dict]:
    return REFERENCE_IMPLS[job](
        read_table_rows(data_dir, "pages" if job is jobs.archive_pages else "documents")
    )


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory) -> dict[str, str]:
    """Return the data directory of each test dataset, keyed by name.

    ``odd`` holds the edge cases. ``unruly`` is ``odd`` with every row duplicated, plus an all-null
    row and conflicting column names.
    """
    docs = corpora.make_edge_case_documents()
    labels = [
        (doc["doc_id"], None, (0, 0, 1, None, 7)[i % 5]) for i, doc in enumerate(docs)
    ]
    tables = {
        "documents": docs,
        "pages": corpora.make_edge_case_pages(),
        "labels": labels,
    }
    edge_case_dir = corpora.write_corpus(tmp_path_factory.mktemp("odd"), **tables)
    dirty_dir = str(tmp_path_factory.mktemp("unruly"))
    for name in tables:
        df = jobs.read_corpus_table(spark, edge_case_dir, name)
        null_row_df = spark.range(1).select(*(lit(None) for _ in df.columns))
        dirty_df = corpora.with_conflicting_columns(df.union(df).union(null_row_df))
        dirty_df.write.parquet(f"{dirty_dir}/{name}.parquet")
    empty_dir = corpora.write_corpus(tmp_path_factory.mktemp("empty"))
    return {
        "odd": edge_case_dir,
        "unruly": dirty_dir,
        "empty": empty_dir,
        "sample": sample_dir("sf0.001"),
    }


@pytest.fixture(scope="module")
def result(spark, folders):
    """Return a function that gets a job's output rows for a named dataset.

    The first call for a job runs it on all datasets concurrently and caches the results.
    """
    futures_by_job = {}

    def get_rows(job, name: str) -> list[dict]:
        def run_job(data_dir: str) -> list[dict]:
            return collect_rows(job(spark, data_dir).drop("file"))

        if job not in futures_by_job:
            with ThreadPoolExecutor(len(folders)) as pool:
                futures_by_job[job] = {
                    dataset: pool.submit(run_job, path)
                    for dataset, path in folders.items()
                }
        return futures_by_job[job][name].result()

    return get_rows


@parametrize_jobs(REFERENCE_IMPLS)
@pytest.mark.parametrize("name", ["odd", "sample"])
def test_job_matches_python_reference(result, folders, job, name):
    assert_same_rows(result(job, name), compute_expected_rows(job, folders[name]))


@parametrize_jobs(SQL_BY_JOB)
@pytest.mark.parametrize("name", ["odd", "sample"])
def test_job_matches_sql_reference(result, folders, job, name):
    assert_same_rows(
        result(job, name), run_duckdb_query(folders[name], SQL_BY_JOB[job])
    )


@parametrize_jobs(JOBS)
def test_empty_input_returns_no_rows(result, job):
    assert result(job, "empty") == []


@parametrize_jobs(JOBS)
def test_handles_duplicate_rows_null_ids_and_conflicting_columns(result, folders, job):
    rows = result(job, "unruly")
    id_col = "page_id" if job is jobs.archive_pages else "doc_id"
    rows_with_id = [row for row in rows if row[id_col] is not None]
    assert len(rows) - len(rows_with_id) == 1
    if job in (jobs.export_token_files, jobs.round_trip_byte_bpe, jobs.score_toxicity):
        assert len(rows_with_id) == 2 * len(result(job, "odd"))
    elif job is jobs.pack_corpus:
        expected_token_count = sum(
            row["n_tokens"]
            for row in compute_expected_rows(jobs.export_token_files, folders["odd"])
        )
        assert sum(row["n_tokens"] for row in rows_with_id) == expected_token_count
    else:
        assert_same_rows(rows_with_id, result(job, "odd"))
