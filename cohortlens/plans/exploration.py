"""Profiling and data quality reports for exploring the exports before modelling."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import asc_nulls_last, col, concat_ws, desc, lit, row_number

from cohortlens.domain import COURSE_KEY, ENROLMENT_KEY, NUMERIC_FEATURES
from cohortlens.functions.cleaning import text_or_null, to_number
from cohortlens.functions.labels import outcome_label
from cohortlens.operators.clicks import (
    aggregate_clicks_by_resource_type,
    estimate_weekly_reach,
)
from cohortlens.operators.enrolments import (
    CourseData,
    count_unknown_outcomes,
    build_enrolment_features,
    filter_labelled,
    require_known_outcomes,
)
from cohortlens.operators.frames import top_k, union_all
from cohortlens.operators.profiling import (
    audit_join,
    count_outcomes,
    describe,
    summarize_missing_values,
    summarize_table_shapes,
    value_counts,
)
from cohortlens.operators.submissions import compute_assessment_stats, join_assessments
from cohortlens.sources.schemas import EXPORT_TABLES, ColumnKind, get_columns_by_kind
from cohortlens.sources.tables import (
    to_raw_schema,
    resolve_table_paths,
    open_table,
    read_table,
    read_tables,
)
from cohortlens.sources.workspace import materialize

_TOP_GROUPS_LIMIT = 15
_DESCRIBED_COLUMNS = ["num_of_prev_attempts", "studied_credits"]
_DESCRIBED_FACT_COLUMNS = {
    "student_assessment": ["date_submitted", "score"],
    "student_vle": ["date", "sum_click"],
}


def profile_raw_dataset(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Report table shapes, outcomes, labels, missing values, top course groups and summary stats.

    The result is in long format, with one ``value`` per ``section``, ``item`` and ``statistic``.
    """
    paths = resolve_table_paths(spark, raw_dir, EXPORT_TABLES)
    tables = {table: open_table(spark, path, table) for table, path in paths.items()}
    # Every section reads the enrolments, so materialize them to parse the input only once.
    tables["student_info"] = materialize(tables["student_info"])
    # Only nulls and missing-value markers count as missing. Other unparseable values in a numeric
    # column are invalid rather than missing.
    columns_to_clean = get_columns_by_kind(
        "student_info", ColumnKind.TEXT, ColumnKind.NUMBER
    )
    students = (
        to_raw_schema(tables["student_info"], paths["student_info"], "student_info")
        .withColumns({name: text_or_null(name) for name in columns_to_clean})
        .withColumn("target_label", outcome_label("final_result"))
    )
    numeric_df = students.withColumns(
        {name: to_number(name) for name in _DESCRIBED_COLUMNS}
    )
    group_key = concat_ws("|", *COURSE_KEY, "target_label")
    group_counts = value_counts(students, [*COURSE_KEY, "target_label"])
    missing_df = summarize_missing_values(students, students.columns)
    stats_df = describe(numeric_df, _DESCRIBED_COLUMNS)
    return union_all(
        [
            _build_profile_section(
                "shape",
                summarize_table_shapes(tables),
                "table_name",
                rows="row_count",
                columns="column_count",
            ),
            _build_profile_section(
                "outcome",
                value_counts(students, ["final_result"]),
                "final_result",
                "count",
            ),
            _build_profile_section(
                "label",
                value_counts(students, ["target_label"]),
                "target_label",
                "count",
            ),
            _build_profile_section(
                "missing",
                missing_df,
                "column_name",
                count="missing_count",
                percent="missing_percent",
            ),
            _build_profile_section(
                "course_label",
                group_counts.orderBy(desc("count"), group_key).limit(_TOP_GROUPS_LIMIT),
                group_key,
                "count",
            ),
            _build_profile_section(
                "describe",
                stats_df,
                "column_name",
                "mean",
                "std",
                "p25",
                "p50",
                "p75",
                count="value_count",
                min="min_value",
                max="max_value",
            ),
        ]
    )


def _build_profile_section(
    section: str,
    report: DataFrame,
    item: Column | str,
    *statistics: str,
    **aliases: str
) -> DataFrame:
    """Unpivot the selected report columns into profile rows, optionally under aliases."""
    columns = {**{statistic: statistic for statistic in statistics}, **aliases}
    values = [col(column).cast("double") for column in columns.values()]
    wide_df = report.select(lit(section), item, *values).toDF(
        "section", "item", *columns
    )
    return wide_df.unpivot(["section", "item"], None, "statistic", "value")


def preview_export(
    spark: SparkSession, data_dir: str, table: str, rows: int = 5
) -> DataFrame:
    """Return an export's first rows, sorted by batch and column values regardless of file order."""
    columns = sorted(EXPORT_TABLES[table], key=lambda name: name != "batch_no")
    export_df = read_table(spark, data_dir, table).select(*columns)
    return top_k(export_df, [asc_nulls_last(name) for name in columns], rows)


def preview_activity(spark: SparkSession, data_dir: str, rows: int = 1000) -> DataFrame:
    """Return the first rows of the click log, the largest export."""
    return preview_export(spark, data_dir, "student_vle", rows)


def unknown_outcomes(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """List the final results that map to no label. In strict mode, fail if there are any."""
    students = read_table(spark, data_dir, "student_info")
    if strict:
        require_known_outcomes(students)
    return count_unknown_outcomes(students)


def outcomes_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outcome counts and the at-risk share for each course and demographic level."""
    return count_outcomes(read_table(spark, data_dir, "student_info"))


def join_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped or left unmatched by each join in the feature pipeline."""
    data = CourseData.read(spark, data_dir)
    enriched_submissions = join_assessments(data.student_assessment, data.assessments)
    tables = data._replace(student_assessment=enriched_submissions)._asdict()
    joins = [
        ("student_info", "courses", COURSE_KEY),
        ("student_info", "student_registration", ENROLMENT_KEY),
        ("student_registration", "student_info", ENROLMENT_KEY),
        ("student_vle", "student_info", ENROLMENT_KEY),
        ("student_assessment", "assessments", ["id_assessment"]),
        ("student_assessment", "student_info", ENROLMENT_KEY),
    ]
    return union_all(
        audit_join(tables[source], tables[target], join_key).select(
            lit(source).alias("source_table"), lit(target).alias("target_table"), "*"
        )
        for source, target, join_key in joins
    )


def feature_gaps_by_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank numeric features within each course by missing-value count before median imputation."""
    enrolments = build_enrolment_features(CourseData.read(spark, data_dir))
    rank_window = Window.partitionBy(*COURSE_KEY).orderBy(
        desc("missing_count"), "column_name"
    )
    return summarize_missing_values(enrolments, NUMERIC_FEATURES, COURSE_KEY).select(
        *COURSE_KEY,
        col("column_name").alias("measure"),
        col("row_count").alias("enrolments"),
        "missing_count",
        "missing_percent",
        row_number().over(rank_window).alias("gap_rank"),
    )


def describe_features_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics of each numeric feature for Good and At_Risk enrolments."""
    enrolments = filter_labelled(
        build_enrolment_features(CourseData.read(spark, data_dir))
    )
    features_df = materialize(enrolments.select("target_label", *NUMERIC_FEATURES))
    stats_df = describe(features_df, NUMERIC_FEATURES, ["target_label"])
    return stats_df.withColumnRenamed("column_name", "measure").drop("missing_count")


def results_by_assessment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize submissions per assessment, to spot low scores and late or unscored work."""
    tables = read_tables(spark, data_dir, ["student_assessment", "assessments"])
    return compute_assessment_stats(tables["student_assessment"], tables["assessments"])


def activity_by_resource_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the click log by course and learning resource type."""
    tables = read_tables(spark, data_dir, ["student_vle", "vle"])
    return aggregate_clicks_by_resource_type(tables["student_vle"], tables["vle"])


def approx_describe_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric columns of both fact tables per batch, to detect bad exports."""
    tables = read_tables(spark, data_dir, _DESCRIBED_FACT_COLUMNS)
    stats_df = union_all(
        describe(tables[table], columns, ["batch_no"], exact=False).withColumn(
            "table_name", lit(table)
        )
        for table, columns in _DESCRIBED_FACT_COLUMNS.items()
    )
    key_columns = ["table_name", "column_name", "batch_no"]
    return stats_df.select(
        *key_columns, *(name for name in stats_df.columns if name not in key_columns)
    )


def approx_active_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly and cumulative distinct active students for each course."""
    return estimate_weekly_reach(read_table(spark, data_dir, "student_vle"))
