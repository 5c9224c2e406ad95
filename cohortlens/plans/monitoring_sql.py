"""DuckDB SQL equivalents of the service's traffic and metric reports. Timestamps are naive UTC."""

from cohortlens.operators.traffic import BUCKET_LABELS


def floor_to_window(ts: str, seconds: int) -> str:
    """Return SQL that floors a timestamp to the start of its epoch-aligned window."""
    return f"time_bucket(INTERVAL {seconds} SECOND, {ts}, TIMESTAMP '1970-01-01')"


COUNTED_REQUESTS = """
SELECT DISTINCT ON (request_id) request_id, make_timestamp(epoch_us(ts)) AS ts, instance, status,
       if(status = 'success', prediction, NULL) AS prediction,
       if(isfinite(probability_good), probability_good, NULL) AS probability,
       if(isfinite(latency_seconds), latency_seconds, NULL) AS latency
FROM request_log WHERE status IN ('success', 'error')
"""

BUCKET_BOUNDS = f"""
SELECT label, ltrim(label, '+')::DOUBLE AS bound
FROM (SELECT unnest({list(BUCKET_LABELS)}) AS label)
"""

READINGS = """
SELECT series, instance, make_timestamp(epoch_us(ts)) AS ts, max(value) AS value
FROM metric_samples WHERE isfinite(value) GROUP BY ALL
"""

LATEST_TS = "(SELECT make_timestamp(epoch_us(max(ts))) FROM metric_samples)"

_READINGS_WITH_LAG_LEAD = f"""
SELECT *, lag(value) OVER by_ts AS value_before, lead(ts) OVER by_ts AS next_ts,
       (epoch_us(coalesce(lead(ts) OVER by_ts, {LATEST_TS})) - epoch_us(ts)) / 1e6 AS lasts
FROM ({READINGS}) WINDOW by_ts AS (PARTITION BY series, instance ORDER BY ts)
"""

SERVICE_METRICS = f"""
WITH requests AS ({COUNTED_REQUESTS})
SELECT instance,
       'prediction_' || unnest(['requests_total', 'errors_total', 'latency_seconds_count',
                                'latency_seconds_sum']) AS metric,
       '' AS label,
       unnest([count(*), count(*) FILTER (status = 'error'), count(latency),
               coalesce(sum(latency), 0)]) AS value
FROM requests GROUP BY instance
UNION ALL
SELECT instance, 'prediction_class_total', prediction, count(*)
FROM requests WHERE prediction IS NOT NULL GROUP BY ALL
UNION ALL
SELECT instance, 'prediction_latency_seconds_bucket', label, count(*) FILTER (latency <= bound)
FROM requests, ({BUCKET_BOUNDS}) GROUP BY ALL
"""

REQUEST_COUNTS_PER_MINUTE = f"""
SELECT *, errors / requests AS error_rate, (sum(requests) OVER so_far)::BIGINT AS requests_total,
       (sum(errors) OVER so_far)::BIGINT AS errors_total
FROM (SELECT instance, {floor_to_window("ts", 60)} AS minute_start, count(*) AS requests,
             count(*) FILTER (status = 'error') AS errors
      FROM ({COUNTED_REQUESTS}) GROUP BY ALL)
WINDOW so_far AS (PARTITION BY instance ORDER BY minute_start)
"""

PREDICTION_MIX = f"""
SELECT window_start, prediction, predictions,
       predictions / sum(predictions) OVER (PARTITION BY window_start) AS share,
       mean_probability_good,
       (sum(predictions) OVER (PARTITION BY prediction ORDER BY window_start))::BIGINT
           AS predictions_total
FROM (SELECT {floor_to_window("ts", 300)} AS window_start, prediction, count(*) AS predictions,
             avg(probability) AS mean_probability_good
      FROM ({COUNTED_REQUESTS}) WHERE prediction IS NOT NULL GROUP BY ALL)
"""

LATENCY_HISTOGRAM = f"""
SELECT window_start, label AS upper_bound, bucket_count,
       (sum(bucket_count) OVER (PARTITION BY label ORDER BY window_start))::BIGINT AS bucket_total,
       window_count, window_sum
FROM (SELECT {floor_to_window("ts", 300)} AS window_start, label,
             count(*) FILTER (latency <= bound) AS bucket_count, count(*) AS window_count,
             sum(latency) AS window_sum
      FROM ({COUNTED_REQUESTS}), ({BUCKET_BOUNDS}) WHERE latency IS NOT NULL GROUP BY ALL)
"""

LATENCY_QUANTILES_FROM_BUCKETS = f"""
WITH buckets AS (
    SELECT instance, bound, count(*) FILTER (latency <= bound) AS n, count(*) AS latency_count
    FROM ({COUNTED_REQUESTS}), ({BUCKET_BOUNDS}) WHERE latency IS NOT NULL GROUP BY ALL),
steps AS (
    SELECT *, lag(bound, 1, 0) OVER upward AS low, lag(n, 1, 0) OVER upward AS below
    FROM buckets WINDOW upward AS (PARTITION BY instance ORDER BY bound)),
ranked AS (
    SELECT *, latency_count * percentile / 100 AS place
    FROM steps, (SELECT unnest([50, 95, 99]) AS percentile))
SELECT instance, percentile, latency_count,
       if(isfinite(bound), low + (bound - low) * (place - below) / (n - below), 10)
           AS estimate_seconds
FROM ranked WHERE below < place AND place <= n
"""

LATEST_VALUES = f"""
SELECT series, instance, arg_max(value, ts) AS value, max(ts) AS sample_ts, min(ts) AS first_ts
FROM ({READINGS}) GROUP BY ALL
"""

DASHBOARD_SERIES = f"""
SELECT series, instance, step_time, arg_max(value, ts) AS value, max(ts) AS sample_ts
FROM (SELECT *, {floor_to_window("ts", 60)} + to_minutes(unnest(range(11))) AS step_time FROM ({READINGS}))
WHERE ts <= step_time AND ts > step_time - INTERVAL 600 SECOND AND step_time <= {LATEST_TS}
GROUP BY ALL
"""

NO_DATA_GAPS = f"""
SELECT series, instance, ts AS gap_start, coalesce(next_ts, {LATEST_TS}) AS gap_end,
       lasts AS gap_seconds, next_ts IS NULL AS is_open, lasts > 600 AS exceeds_lookback
FROM ({_READINGS_WITH_LAG_LEAD}) WHERE lasts > 30
"""

COUNTER_INCREASE = f"""
SELECT series, instance, {floor_to_window("ts", 300)} AS window_start, count(*) AS step_count,
       count(*) FILTER (value < value_before) AS reset_count,
       sum(if(value < value_before, value, value - value_before)) AS increase,
       increase / 300 AS rate_per_second
FROM ({_READINGS_WITH_LAG_LEAD}) WHERE ends_with(series, '_total') AND value_before IS NOT NULL
GROUP BY series, instance, window_start
"""

INSTANCE_AVAILABILITY = f"""
SELECT series, instance, sum(if(value < 1, 0, least(lasts, 600))) AS up_seconds,
       sum(if(value < 1, least(lasts, 600), 0)) AS down_seconds,
       sum(greatest(lasts - 600, 0)) AS unknown_seconds,
       up_seconds / nullif(up_seconds + down_seconds, 0) AS availability,
       count(*) FILTER (value < 1 AND coalesce(value_before, 1) >= 1) AS outages
FROM ({_READINGS_WITH_LAG_LEAD}) WHERE series IN ('api_up', 'model_artifact_ready') GROUP BY series, instance
"""
