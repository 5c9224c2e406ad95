"""DuckDB SQL equivalents of the per-enrolment features."""

from cohortlens.domain import (
    CLICK_FEATURES,
    DEMOGRAPHIC_COLUMNS,
    ENROLMENT_KEY,
    SUBMISSION_FEATURES,
)
from cohortlens.functions.cleaning_sql import parse_number_sql, text

KEY = ", ".join(ENROLMENT_KEY)
HAS_KEY = " AND ".join(f"{name} IS NOT NULL" for name in ENROLMENT_KEY)

STUDENTS = f"""
SELECT {KEY},
       {", ".join(f"coalesce({text(name)}, 'Unknown') AS {name}" for name in DEMOGRAPHIC_COLUMNS)},
       {parse_number_sql("num_of_prev_attempts")} AS num_of_prev_attempts,
       {parse_number_sql("studied_credits")} AS studied_credits,
       {text("final_result")} AS final_result,
       CASE WHEN student_info.final_result IN ('Pass', 'Distinction') THEN 'Good'
            WHEN student_info.final_result IN ('Fail', 'Withdrawn') THEN 'At_Risk'
       END AS target_label
FROM student_info
"""

CLICKS = f"""
SELECT {KEY}, id_site, batch_no, {parse_number_sql("date")} AS day_no,
       coalesce({parse_number_sql("sum_click")}, 0) AS clicks
FROM student_vle
"""

SUBMISSION_DETAILS = f"""
SELECT id_assessment, id_student, code_module, code_presentation, date_submitted, due_day,
       is_banked, score, weight,
       coalesce(date_submitted > due_day, false)::INT AS late_submission,
       coalesce(score, 0) * weight AS weighted_score_part,
       CASE WHEN score IS NULL THEN 0 ELSE weight END AS score_weight
FROM (SELECT id_assessment, id_student, {parse_number_sql("date_submitted")} AS date_submitted,
             coalesce({parse_number_sql("is_banked")}, 0) AS is_banked, {parse_number_sql("score")} AS score
      FROM student_assessment)
LEFT JOIN (SELECT id_assessment, code_module, code_presentation, {parse_number_sql("date")} AS due_day,
                  coalesce({parse_number_sql("weight")}, 0) AS weight
           FROM assessments) USING (id_assessment)
"""

_SUBMISSION_AGGS = """
count(*) AS assessment_submitted_count,
avg(score) AS assessment_mean_score,
min(score) AS assessment_min_score,
max(score) AS assessment_max_score,
sum(late_submission)::BIGINT AS assessment_late_count,
sum(is_banked) AS assessment_banked_count,
sum(score * weight) / nullif(sum(weight) FILTER (score IS NOT NULL), 0) AS assessment_weighted_score
"""

_CLICK_AGGS = """
sum(clicks) AS vle_total_clicks,
count(*) AS vle_interaction_count,
min(day_no) AS vle_first_click_day,
max(day_no) AS vle_last_click_day,
coalesce(sum(clicks) FILTER (day_no < 0), 0) AS vle_clicks_before_start,
coalesce(sum(clicks) FILTER (day_no BETWEEN 0 AND 30), 0) AS vle_clicks_first_30_days,
coalesce(sum(clicks) FILTER (day_no BETWEEN 0 AND 60), 0) AS vle_clicks_first_60_days,
count(DISTINCT day_no) AS vle_active_days,
coalesce(sum(clicks) / nullif(count(DISTINCT day_no), 0), 0) AS vle_avg_clicks_per_active_day
"""

ASSESSMENT_FEATURES = f"""
SELECT {KEY}, {_SUBMISSION_AGGS} FROM ({SUBMISSION_DETAILS}) WHERE {HAS_KEY} GROUP BY ALL
"""

ACTIVITY_FEATURES = (
    f"SELECT {KEY}, {_CLICK_AGGS} FROM ({CLICKS}) WHERE {HAS_KEY} GROUP BY ALL"
)

ENROLMENT_FEATURES = f"""
SELECT {KEY}, {", ".join(DEMOGRAPHIC_COLUMNS)}, num_of_prev_attempts, studied_credits,
       {parse_number_sql("module_presentation_length")} AS module_presentation_length,
       {parse_number_sql("date_registration")} AS date_registration,
       {", ".join(SUBMISSION_FEATURES + CLICK_FEATURES)}, target_label
FROM ({STUDENTS})
LEFT JOIN courses USING (code_module, code_presentation)
LEFT JOIN student_registration USING ({KEY})
LEFT JOIN ({ASSESSMENT_FEATURES}) USING ({KEY})
LEFT JOIN ({ACTIVITY_FEATURES}) USING ({KEY})
"""

FEATURES_AS_OF_DAY = " UNION ALL ".join(f"""
    SELECT * FROM (SELECT {KEY}, {cutoff} AS cutoff_day FROM student_info)
    LEFT JOIN (SELECT {KEY}, {_SUBMISSION_AGGS} FROM ({SUBMISSION_DETAILS})
               WHERE date_submitted <= {cutoff} GROUP BY ALL) USING ({KEY})
    LEFT JOIN (SELECT {KEY}, {_CLICK_AGGS} FROM ({CLICKS})
               WHERE day_no <= {cutoff} GROUP BY ALL) USING ({KEY})
    """ for cutoff in (30, 60))

WEEKLY_ACTIVITY_SNAPSHOTS = f"""
SELECT {KEY}, week, week_clicks, week_active_days,
       sum(week_clicks) OVER so_far AS total_clicks,
       (sum(visits) OVER so_far)::BIGINT AS interaction_count,
       (sum(week_active_days) OVER so_far)::BIGINT AS active_days,
       max(last_day) OVER so_far AS last_click_day,
       sum(week_clicks) OVER so_far / sum(week_active_days) OVER so_far AS avg_clicks_per_active_day
FROM (SELECT {KEY}, floor(day_no / 7)::BIGINT AS week, sum(clicks) AS week_clicks,
             count(DISTINCT day_no) AS week_active_days, count(*) AS visits, max(day_no) AS last_day
      FROM ({CLICKS}) WHERE {HAS_KEY} AND day_no IS NOT NULL GROUP BY ALL)
WINDOW so_far AS (PARTITION BY {KEY} ORDER BY week)
"""
