from dataclasses import replace

from pyspark.sql.functions import expr, length

from cohortlens.llm.exact_dedup import (
    IGNORE_WHITESPACE_RULE,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from cohortlens.llm.steps import join_with_skew_handling
from cohortlens.session import scoped_settings
from tests.llm import plain
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows


def collect_keep_ids(report_df) -> dict[int, int]:
    return {row.doc_id: row.keep_id for row in report_df.collect()}


def test_default_rule_requires_identical_bytes_and_keeps_smallest_id(spark):
    docs_df = table(
        spark, documents({7: "a b", 3: "a b", 1: "a  b", 2: "A b", 9: None, 8: ""})
    )
    assert collect_keep_ids(find_exact_duplicates(docs_df)) == {
        7: 3,
        3: 3,
        1: 1,
        2: 2,
        9: 8,
        8: 8,
    }


def test_ignore_whitespace_rule_keeps_longest_text_then_smallest_id(spark):
    docs_df = table(spark, documents({1: "ab", 4: "a\tb", 3: "a b", 2: "a\u00a0b"}))
    assert collect_keep_ids(find_exact_duplicates(docs_df, IGNORE_WHITESPACE_RULE)) == {
        1: 3,
        4: 3,
        3: 3,
        2: 2,
    }


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    colliding_rule = replace(
        IGNORE_WHITESPACE_RULE, fingerprint=lambda content: length(content) % 2
    )
    report_df = find_exact_duplicates(
        table(spark, make_edge_case_documents()), colliding_rule
    )
    actual_df = report_df.withColumnRenamed("content_sha256", "text_sha256")
    assert_same_rows(actual_df, plain.exact_copies(make_edge_case_documents()))


def test_large_duplicate_group_has_single_keep_id(spark):
    docs = documents(["hot" if i % 3 == 1 else f"text {i}" for i in range(3000)])
    report_df = find_exact_duplicates(table(spark, docs)).filter("group_size > 1")
    assert report_df.groupBy("keep_id", "group_size").count().collect() == [
        (1, 1000, 1000)
    ]


def test_drop_duplicates_preserves_schema_and_null_id_rows(spark):
    docs = documents({1: "same", 2: "same", None: "same"}) + documents(
        {1: "same", 5: "b"}
    )
    input_df = with_conflicting_columns(table(spark, docs + documents({5: "a"})))
    deduped_df = drop_exact_duplicates(input_df)
    assert deduped_df.dtypes == input_df.dtypes
    actual = {(row["doc_id"], row["text"]) for row in collect_rows(deduped_df)}
    assert deduped_df.count() == 3 and actual == {(1, "same"), (None, "same"), (5, "b")}


def test_join_splits_skewed_partition(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    skewed_df = spark.range(0, 90_000, 1, 6).withColumn(
        "key", expr("if(id % 3 = 0, 0, id)")
    )
    with scoped_settings(spark, settings):
        joined_df = join_with_skew_handling(
            skewed_df, skewed_df.groupBy("key").count(), ["key"]
        )
        assert len(joined_df.toArrow()) == 90_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()
