"""DuckDB SQL equivalents of the bundle readiness, scoring and model evaluation jobs."""

from cohortlens.plans.feature_table_sql import encoding_ctes
from cohortlens.plans.measures_sql import KEY, STUDENTS


def _has_no_nulls(list_expr: str) -> str:
    return f"coalesce(len({list_expr}) = list_count({list_expr}), false)"


_LAYERS_COMPLETE = f"""
coalesce(len(list_filter(layers, lambda l: NOT (
    {_has_no_nulls("l.weights")} AND {_has_no_nulls("flatten(l.weights)")} AND {_has_no_nulls("l.bias")}))) = 0, false)
"""

BUNDLE_READINESS = f"""
WITH checked AS (
    SELECT *, list_filter([
        if({_LAYERS_COMPLETE}, NULL, 'layers'),
        if({_has_no_nulls("scaler.mean")} AND {_has_no_nulls("scaler.scale")}, NULL, 'scaler'),
        if({_has_no_nulls("feature_columns")}, NULL, 'feature_columns'),
        if({_has_no_nulls("class_labels")}, NULL, 'class_labels')
    ], lambda piece: piece IS NOT NULL) AS missing_pieces,
    len(missing_pieces) = 0 AS is_ready,
    if({_has_no_nulls("feature_columns")}, feature_columns, NULL) AS names
    FROM model_bundles)
SELECT model_version, is_ready,
       is_ready AND model_version = max(model_version) FILTER (is_ready) OVER () AS is_deployed,
       missing_pieces, len(names)::INT AS feature_count, names AS feature_columns,
       if({_LAYERS_COMPLETE}, list_sum([len(flatten(l.weights)) + len(l.bias) FOR l IN layers]), NULL)
           ::BIGINT AS parameter_count
FROM checked
"""

READY_BUNDLES = f"""
SELECT model_bundles.*, is_deployed
FROM model_bundles JOIN ({BUNDLE_READINESS}) USING (model_version) WHERE is_ready
"""


def scoring_ctes(examples_query: str, bundle_filter: str = "is_deployed") -> str:
    """Build the scoring CTEs for a ``WITH RECURSIVE`` clause, ending in ``scores``.

    ``examples_query`` must return an ``id`` and a map column ``sent`` from feature name to value.
    Each recursive step applies one layer of the network.
    """
    return f"""
    bundles AS MATERIALIZED (SELECT * FROM ({READY_BUNDLES}) WHERE {bundle_filter}),
    units AS MATERIALIZED (
        SELECT model_version, layer_no, layer_no = len(layers) AS is_last,
               list_transform(layer.bias, lambda bias, j:
                   list_append(list_transform(layer.weights, lambda w: w[j]), bias)) AS units
        FROM (SELECT *, unnest(layers) AS layer, generate_subscripts(layers, 1) AS layer_no
              FROM bundles)),
    inputs AS MATERIALIZED (
        SELECT id, model_version, list(x ORDER BY i) AS picked,
               list((x - mean) / scale ORDER BY i) AS scaled
        FROM (SELECT id, model_version, i, mean, scale, coalesce(sent[name], 0) AS x
              FROM ({examples_query}),
                   (SELECT model_version, unnest(feature_columns) AS name,
                           generate_subscripts(feature_columns, 1) AS i,
                           unnest(scaler.mean) AS mean, unnest(scaler.scale) AS scale FROM bundles))
        GROUP BY ALL HAVING bool_and(isfinite(x))),
    forward AS (
        SELECT id, model_version, 0::BIGINT AS done, false AS ended, scaled AS z FROM inputs
        UNION ALL
        SELECT id, f.model_version, layer_no, is_last,
               list(greatest(list_dot_product(list_append(z, 1), unit),
                             if(is_last, '-inf'::DOUBLE, 0)) ORDER BY j)
        FROM forward f
        JOIN (SELECT *, unnest(units) AS unit, generate_subscripts(units, 1) AS j FROM units) u
            ON u.model_version = f.model_version AND layer_no = done + 1
        GROUP BY id, f.model_version, layer_no, is_last),
    scores AS MATERIALIZED (
        SELECT id, model_version, 1 / (1 + exp(-z[1])) AS probability_good,
               if(probability_good >= 0.5, 'Good', 'At_Risk') AS prediction
        FROM forward WHERE ended AND NOT isnan(z[1]))
    """


def _scored_ctes(bundle_filter: str = "is_deployed") -> str:
    examples_query = f"""
    SELECT struct_pack({KEY}, target_label) AS id, map_from_entries(list((name, value))) AS sent
    FROM cells WHERE target_label IS NOT NULL GROUP BY ALL
    """
    return f"""
    WITH RECURSIVE {encoding_ctes()}, {scoring_ctes(examples_query, bundle_filter)},
    scored AS (SELECT id.*, model_version, probability_good, prediction FROM scores)
    """


_CONFUSION_COUNTS = """
count(*) FILTER (prediction = 'Good' AND target_label = 'Good') AS true_good,
count(*) FILTER (prediction = 'Good' AND target_label = 'At_Risk') AS false_good,
count(*) FILTER (prediction = 'At_Risk' AND target_label = 'At_Risk') AS true_at_risk,
count(*) FILTER (prediction = 'At_Risk' AND target_label = 'Good') AS false_at_risk
"""

_METRICS = """
avg((prediction = target_label)::INT) AS accuracy,
coalesce(avg((target_label = 'Good')::INT) FILTER (prediction = 'Good'), 0) AS "precision",
coalesce(avg((prediction = 'Good')::INT) FILTER (target_label = 'Good'), 0) AS recall,
coalesce(2 * count(*) FILTER (prediction = 'Good' AND target_label = 'Good')
         / nullif(sum((prediction = 'Good')::INT + (target_label = 'Good')::INT), 0), 0) AS f1_score
"""

ENROLMENT_SCORES = f"{_scored_ctes()} SELECT * FROM scored"

BUNDLE_RANKING = f"""
{_scored_ctes("true")}
SELECT *, row_number() OVER (ORDER BY f1_score DESC, model_version) = 1 AS is_best
FROM (SELECT model_version, {_CONFUSION_COUNTS}, {_METRICS} FROM scored GROUP BY model_version)
"""

CONFUSION_MATRIX_BY_COURSE = f"""
{_scored_ctes()}
SELECT code_module, code_presentation, actual, predicted,
       count(*) FILTER (target_label = actual AND prediction = predicted) AS enrolments,
       coalesce(avg((prediction = predicted)::INT) FILTER (target_label = actual), 0)
           AS share_of_actual
FROM scored, (SELECT unnest(['At_Risk', 'Good']) AS actual),
     (SELECT unnest(['At_Risk', 'Good']) AS predicted)
GROUP BY ALL
"""

METRICS_BY_CATEGORY = f"""
{_scored_ctes()}
SELECT category, level, count(*) AS enrolments,
       count(*) FILTER (prediction = 'At_Risk') AS predicted_at_risk,
       count(*) FILTER (prediction = 'Good' AND target_label = 'At_Risk') AS missed_at_risk,
       {_METRICS}
FROM scored JOIN category_cells USING ({KEY}, target_label) GROUP BY category, level
"""

THRESHOLD_SWEEP = f"""
{_scored_ctes()},
tried AS (
    SELECT threshold_percent, target_label,
           if(probability_good >= threshold_percent / 100, 'Good', 'At_Risk') AS prediction
    FROM scored, (SELECT unnest(range(1, 100))::INT AS threshold_percent))
SELECT *, row_number() OVER (ORDER BY f1_score DESC, threshold_percent) = 1 AS is_best
FROM (SELECT threshold_percent, {_CONFUSION_COUNTS}, {_METRICS} FROM tried GROUP BY threshold_percent)
"""

AT_RISK_WATCHLIST = f"""
{_scored_ctes()}
SELECT code_module, code_presentation,
       (row_number() OVER (course ORDER BY prediction, round(probability_good, 9), id_student))::INT
           AS risk_rank,
       id_student, probability_good,
       count(*) FILTER (prediction = 'At_Risk') OVER course AS course_at_risk,
       count(*) OVER course AS course_enrolments
FROM scored WINDOW course AS (PARTITION BY code_module, code_presentation)
QUALIFY risk_rank <= 15 AND prediction = 'At_Risk'
"""

SERVED_PREDICTION_QUALITY = f"""
SELECT code_module, code_presentation, count(*) AS enrolments, {_CONFUSION_COUNTS}, {_METRICS}
FROM (SELECT * FROM request_log WHERE status = 'success' AND prediction IN ('Good', 'At_Risk')
      QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY ts DESC, request_id DESC) = 1)
JOIN ({STUDENTS}) USING ({KEY})
WHERE target_label IS NOT NULL GROUP BY code_module, code_presentation
"""
