"""DuckDB SQL equivalents of the feature table and its fitted state."""

from cohortlens.domain import CATEGORICAL_COLUMNS, NUMERIC_FEATURES
from cohortlens.plans.measures_sql import ENROLMENT_FEATURES, KEY, STUDENTS

_MEASURE_VALUES = ", ".join(f"{name}::DOUBLE" for name in NUMERIC_FEATURES)

# Unpivot to long format: one row per enrolment and numeric feature or categorical column.
MEASURES_LONG = f"""
SELECT {KEY}, target_label, unnest({NUMERIC_FEATURES}) AS measure, unnest([{_MEASURE_VALUES}]) AS value,
       unnest(range(1, {len(NUMERIC_FEATURES) + 1}))::INT AS position
FROM ({ENROLMENT_FEATURES})
"""
CATEGORIES_LONG = f"""
SELECT {KEY}, final_result, target_label, unnest({CATEGORICAL_COLUMNS}) AS category,
       unnest([{", ".join(CATEGORICAL_COLUMNS)}]) AS level, unnest(range({len(CATEGORICAL_COLUMNS)})) AS category_no
FROM ({STUDENTS})
"""


def encoding_ctes(fit_predicate: str = "target_label IS NOT NULL") -> str:
    """Return the encoding CTEs, ending in ``cells``: one row per enrolment and feature."""
    return f"""
    measure_cells AS MATERIALIZED ({MEASURES_LONG}),
    category_cells AS MATERIALIZED ({CATEGORIES_LONG}),
    medians AS (
        SELECT measure, position, count(value) AS present_count,
               count(*) - count(value) AS null_count, coalesce(median(value), 0) AS fill_value
        FROM measure_cells WHERE {fit_predicate} GROUP BY ALL),
    levels AS (
        SELECT category, level, category || '_' || level AS feature_name,
               (row_number() OVER (ORDER BY category_no, level))::INT AS position,
               count(*) AS enrolments
        FROM category_cells WHERE {fit_predicate} GROUP BY category, category_no, level),
    cells AS MATERIALIZED (
        SELECT {KEY}, target_label, position, measure AS name, coalesce(value, fill_value) AS value,
               measure_cells.value IS NULL AS filled
        FROM measure_cells JOIN medians USING (measure, position)
        UNION ALL
        SELECT {KEY}, target_label, {len(NUMERIC_FEATURES)} + position, feature_name,
               (category_cells.level = levels.level)::DOUBLE, false
        FROM category_cells JOIN levels USING (category))
    """


FEATURE_MEDIANS = f"WITH {encoding_ctes()} SELECT * FROM medians"

CATEGORY_VOCABULARY = f"WITH {encoding_ctes()} SELECT * FROM levels"

FEATURE_TABLE = f"""
WITH {encoding_ctes()}
SELECT {KEY}, {", ".join(f"max(value) FILTER (name = '{name}') AS {name}" for name in NUMERIC_FEATURES)},
       list(try_cast(value AS INT) ORDER BY position) FILTER (position > {len(NUMERIC_FEATURES)})
           AS indicators,
       target_label, (target_label = 'Good')::INT AS target
FROM cells WHERE target_label IS NOT NULL GROUP BY {KEY}, target_label
"""

DATASET_MANIFEST = f"""
WITH {encoding_ctes()},
names AS (SELECT {NUMERIC_FEATURES} || list(feature_name ORDER BY position) AS names FROM levels),
sizes AS (SELECT count(target_label) AS labelled, count(*) FILTER (target_label = 'Good') AS good
          FROM ({STUDENTS}))
SELECT labelled AS row_count, len(names)::INT + 2 AS column_count, len(names)::INT AS feature_count,
       'target' AS target_column, 'target_label' AS target_label_column,
       ['At_Risk', 'Good'] AS class_labels, labelled - good AS at_risk_count, good AS good_count,
       names AS feature_columns
FROM names, sizes
"""

FEATURE_EXPORT_COLUMNS = f"""
WITH {encoding_ctes()},
width AS (SELECT max(position) AS width FROM cells),
exported AS (
    SELECT position, name, value, target_label FROM cells
    UNION ALL SELECT width + 1, 'target_label', NULL, target_label FROM ({STUDENTS}), width
    UNION ALL SELECT width + 2, 'target', (target_label = 'Good')::INT, target_label
              FROM ({STUDENTS}), width)
SELECT position, name AS column_name, count(*) AS row_count, 0::BIGINT AS missing_count,
       min(value) AS min_value, max(value) AS max_value, sum(value) AS value_sum
FROM exported WHERE target_label IS NOT NULL GROUP BY position, name
"""

_IS_LATEST_PRESENTATION = (
    "code_presentation = (SELECT max(code_presentation) FROM student_info)"
)
_IS_LABELLED_HISTORY = f"target_label IS NOT NULL AND NOT {_IS_LATEST_PRESENTATION}"

NEW_PRESENTATION_VECTORS = f"""
WITH {encoding_ctes(_IS_LABELLED_HISTORY)},
scaler AS (
    SELECT position, avg(value) AS mean, if(min(value) = max(value), 1, stddev_pop(value)) AS scale
    FROM cells WHERE {_IS_LABELLED_HISTORY} GROUP BY ALL)
SELECT {KEY}, list(value ORDER BY position) AS features,
       list((value - mean) / scale ORDER BY position) AS scaled,
       (count(*) FILTER (filled))::INT AS filled_count,
       ({len(CATEGORICAL_COLUMNS)} - sum(value) FILTER (position > {len(NUMERIC_FEATURES)}))::INT AS unseen_count
FROM cells JOIN scaler USING (position) WHERE {_IS_LATEST_PRESENTATION} GROUP BY {KEY}
"""
