"""DuckDB SQL for the expected state of the incremental tables, computed from the full input."""

from cohortlens.domain import NUMERIC_FEATURES
from cohortlens.plans.measures_sql import (
    ACTIVITY_FEATURES,
    CLICKS,
    ENROLMENT_FEATURES,
    HAS_KEY,
    KEY,
)
from cohortlens.plans.monitoring_sql import READINGS, floor_to_window

MERGED_ACTIVITY = f"""
SELECT * FROM ({ACTIVITY_FEATURES})
JOIN (SELECT {KEY}, count(DISTINCT batch_no)::INT AS batch_count, max(batch_no) AS last_batch_no
      FROM student_vle GROUP BY ALL) USING ({KEY})
"""

ACTIVE_DAY_GROWTH = f"""
WITH visits AS (
    SELECT *, {HAS_KEY} AND day_no IS NOT NULL AS active,
           batch_no = min(batch_no) OVER (PARTITION BY {KEY}, day_no) AS is_new
    FROM ({CLICKS})),
batches AS (
    SELECT batch_no, count(*) AS row_count, count(*) FILTER (NOT active) AS skipped_rows,
           count(DISTINCT ({KEY}, day_no)) FILTER (active) AS batch_days,
           count(DISTINCT ({KEY}, day_no)) FILTER (active AND is_new) AS new_days
    FROM visits GROUP BY ALL)
SELECT *, (sum(new_days) OVER (ORDER BY batch_no))::BIGINT AS stored_days FROM batches
"""

REFRESHED_ENROLMENTS = f"""
WITH facts AS (
    SELECT {KEY}, batch_no FROM student_vle UNION ALL
    SELECT {KEY}, batch_no FROM student_assessment LEFT JOIN assessments USING (id_assessment)),
touched AS (
    SELECT DISTINCT {KEY}, true AS hit FROM facts
    WHERE batch_no = (SELECT max(batch_no) FROM facts))
SELECT {KEY}, {", ".join(NUMERIC_FEATURES)}, target_label, hit IS NOT NULL AS refreshed
FROM ({ENROLMENT_FEATURES}) LEFT JOIN touched USING ({KEY})
"""

METRIC_ROLLUPS = f"""
SELECT series, instance, {floor_to_window("ts", 300)} AS window_start, count(*) AS reading_count,
       min(value) AS min_value, avg(value) AS mean_value, max(value) AS max_value,
       max(ts) AS last_ts, arg_max(value, ts) AS last_value
FROM ({READINGS}) GROUP BY ALL
"""
