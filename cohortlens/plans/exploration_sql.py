"""DuckDB SQL equivalents of the exploration reports."""

from cohortlens.domain import COURSE_KEY, ENROLMENT_KEY
from cohortlens.functions.cleaning_sql import parse_number_sql, text
from cohortlens.plans.feature_table_sql import CATEGORIES_LONG, MEASURES_LONG
from cohortlens.plans.measures_sql import (
    CLICKS,
    HAS_KEY,
    KEY,
    STUDENTS,
    SUBMISSION_DETAILS,
)
from cohortlens.sources.schemas import EXPORT_TABLES


def _rounded_percent(numerator: str, denominator: str) -> str:
    """Build SQL for a percentage rounded half-to-even to two decimals using integer arithmetic."""
    hundredths = f"(10000 * {numerator} // {denominator})"
    remainder = f"(10000 * {numerator} % {denominator})"
    return f"({hundredths} + (2 * {remainder} + {hundredths} % 2 > {denominator})::INT) / 100"


_TABLE_SHAPES = " UNION ALL ".join(
    f"SELECT '{table}' AS item, count(*) AS n, {len(columns)} AS width FROM {table}"
    for table, columns in EXPORT_TABLES.items()
)
_MISSING_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS item, count(*) AS total,"
    f" count(*) - count({name if name in ENROLMENT_KEY else text(name)}) AS n FROM student_info"
    for name in EXPORT_TABLES["student_info"]
)

RAW_DATASET_PROFILE = f"""
WITH students AS ({STUDENTS})
SELECT 'shape' AS section, item, unnest(['rows', 'columns']) AS statistic,
       unnest([n, width])::DOUBLE AS value
FROM ({_TABLE_SHAPES})
UNION ALL
SELECT 'outcome', final_result, 'count', count(*) FROM students
WHERE final_result IS NOT NULL GROUP BY final_result
UNION ALL
SELECT 'label', target_label, 'count', count(*) FROM students
WHERE target_label IS NOT NULL GROUP BY target_label
UNION ALL
SELECT 'missing', item, unnest(['count', 'percent']), unnest([n, {_rounded_percent("n", "total")}])
FROM ({_MISSING_COUNTS} UNION ALL
      SELECT 'target_label', count(*), count(*) - count(target_label) FROM students)
WHERE n > 0
UNION ALL
(SELECT 'course_label', concat_ws('|', code_module, code_presentation, target_label) AS item,
        'count', count(*) AS n
 FROM students WHERE target_label IS NOT NULL GROUP BY item ORDER BY n DESC, item LIMIT 15)
UNION ALL
SELECT 'describe', item, unnest(['count', 'mean', 'std', 'min', 'p25', 'p50', 'p75', 'max']),
       unnest([count(x), avg(x), stddev_samp(x), min(x), quantile_cont(x, 0.25), median(x),
               quantile_cont(x, 0.75), max(x)])
FROM (SELECT unnest(['num_of_prev_attempts', 'studied_credits']) AS item,
             unnest([num_of_prev_attempts, studied_credits]) AS x FROM students)
GROUP BY item
"""

ACTIVITY_PREVIEW = f"""
SELECT (row_number() OVER (ORDER BY batch_no, {KEY}, id_site, date, sum_click))::INT AS position, *
FROM (SELECT batch_no, {KEY}, id_site, {parse_number_sql("date")} AS date, {parse_number_sql("sum_click")} AS sum_click
      FROM student_vle)
ORDER BY position LIMIT 1000
"""

UNKNOWN_OUTCOMES = f"""
SELECT coalesce(final_result, '?') AS final_result, count(*) AS enrolments,
       count(DISTINCT (code_module, code_presentation)) AS courses
FROM ({STUDENTS}) WHERE target_label IS NULL GROUP BY ALL
"""

OUTCOMES_BY_CATEGORY = f"""
SELECT category, level, count(*) AS enrolments,
       count(*) FILTER (final_result = 'Distinction') AS distinction_count,
       count(*) FILTER (final_result = 'Pass') AS pass_count,
       count(*) FILTER (final_result = 'Fail') AS fail_count,
       count(*) FILTER (final_result = 'Withdrawn') AS withdrawn_count,
       count(*) - count(target_label) AS unlabelled_count,
       avg((target_label = 'At_Risk')::INT) AS at_risk_share
FROM ({CATEGORIES_LONG}) GROUP BY ALL
"""


def _join_audit_query(source: str, target: str, join_key: list[str]) -> str:
    key_columns = ", ".join(join_key)
    has_null_key = " OR ".join(f"{name} IS NULL" for name in join_key)
    source_relation = (
        f"({SUBMISSION_DETAILS})" if source == "student_assessment" else source
    )
    return f"""
    SELECT '{source}' AS source_table, '{target}' AS target_table, count(*) AS source_rows,
           count(*) FILTER ({has_null_key}) AS null_key_rows, count(found) AS matched_rows,
           count(*) FILTER (found IS NULL AND NOT ({has_null_key})) AS unmatched_rows,
           count(DISTINCT ({key_columns})) FILTER (found IS NULL AND NOT ({has_null_key})) AS unmatched_keys
    FROM {source_relation} LEFT JOIN (SELECT {key_columns}, true AS found FROM {target}) USING ({key_columns})
    """


JOIN_KEY_AUDIT = " UNION ALL ".join(
    [
        _join_audit_query("student_info", "courses", COURSE_KEY),
        _join_audit_query("student_info", "student_registration", ENROLMENT_KEY),
        _join_audit_query("student_registration", "student_info", ENROLMENT_KEY),
        _join_audit_query("student_vle", "student_info", ENROLMENT_KEY),
        _join_audit_query("student_assessment", "assessments", ["id_assessment"]),
        _join_audit_query("student_assessment", "student_info", ENROLMENT_KEY),
    ]
)

MISSING_FEATURES_BY_COURSE = f"""
SELECT *, {_rounded_percent("missing_count", "enrolments")} AS missing_percent,
       (row_number() OVER (PARTITION BY code_module, code_presentation
                           ORDER BY missing_count DESC, measure))::INT AS gap_rank
FROM (SELECT code_module, code_presentation, measure, count(*) AS enrolments,
             count(*) - count(value) AS missing_count
      FROM ({MEASURES_LONG}) GROUP BY ALL)
WHERE missing_count > 0
"""

MEASURES_BY_LABEL = f"""
SELECT target_label, measure, count(value) AS value_count, avg(value) AS mean,
       stddev_samp(value) AS std, min(value) AS min_value, quantile_cont(value, 0.25) AS p25,
       median(value) AS p50, quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM ({MEASURES_LONG}) WHERE target_label IS NOT NULL GROUP BY ALL
"""

RESULTS_BY_ASSESSMENT = f"""
SELECT a.id_assessment, a.code_module, a.code_presentation,
       count(s.id_assessment) AS submitted_count, count(DISTINCT id_student) AS student_count,
       count(score) AS scored_count, count(*) FILTER (late_submission = 1) AS late_count,
       avg(score) AS mean_score, min(score) AS min_score, median(score) AS median_score,
       max(score) AS max_score
FROM assessments a LEFT JOIN ({SUBMISSION_DETAILS}) s ON a.id_assessment = s.id_assessment
GROUP BY ALL
"""

ACTIVITY_BY_RESOURCE_TYPE = f"""
SELECT code_module, code_presentation, coalesce(kind, 'Unknown') AS activity_type,
       count(*) AS interaction_count, sum(clicks) AS total_clicks,
       count(DISTINCT id_student) AS student_count,
       coalesce(sum(clicks) FILTER (day_no < 0), 0) AS clicks_before_start,
       coalesce(sum(clicks) FILTER (day_no BETWEEN 0 AND 30), 0) AS clicks_first_30_days
FROM ({CLICKS}) LEFT JOIN (SELECT id_site, {text("activity_type")} AS kind FROM vle) USING (id_site)
WHERE {HAS_KEY} GROUP BY ALL
"""
