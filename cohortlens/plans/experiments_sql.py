"""DuckDB SQL equivalents of the experiment analysis jobs."""

RUNS = """
SELECT run_id, experiment, run_name, trial, started_at, history,
       params.learning_rate, params.hidden_units, params.dropout,
       metrics.accuracy, metrics."precision", metrics.recall, metrics.f1_score,
       coalesce(isfinite(metrics.f1_score), false) AS scored
FROM training_runs
QUALIFY row_number() OVER (PARTITION BY run_id) = 1
"""

BEST_RUNS = f"""
SELECT experiment, run_id, run_name, trial, started_at, learning_rate, hidden_units, dropout,
       accuracy, "precision", recall, f1_score,
       count(*) OVER rivals AS run_count,
       count(*) FILTER (scored) OVER rivals AS scored_count
FROM ({RUNS})
WINDOW rivals AS (PARTITION BY experiment)
QUALIFY scored AND row_number() OVER (
    PARTITION BY experiment ORDER BY scored DESC, f1_score DESC, started_at, run_id
) = 1
"""

HYPERPARAMETER_COMPARISON = f"""
WITH runs AS ({RUNS}),
lowest AS (
    SELECT run_id, entry.epoch, entry.val_loss
    FROM (SELECT run_id, unnest(history) AS entry FROM runs WHERE scored)
    WHERE entry.epoch IS NOT NULL AND isfinite(entry.val_loss)
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY entry.val_loss, entry.epoch) = 1
)
SELECT runs.learning_rate, runs.hidden_units, runs.dropout,
       count(*) AS run_count,
       count(DISTINCT runs.experiment) AS experiment_count,
       count(*) FILTER (runs.run_id = best.run_id) AS win_count,
       count(*) FILTER (scored) AS scored_count,
       avg(runs.f1_score) FILTER (scored) AS mean_f1_score,
       avg(best.f1_score - runs.f1_score) FILTER (scored) AS mean_f1_gap,
       count(epoch) AS history_count,
       avg(epoch) AS mean_best_epoch,
       avg(val_loss) AS mean_best_val_loss
FROM runs
LEFT JOIN ({BEST_RUNS}) AS best ON best.experiment = runs.experiment
LEFT JOIN lowest ON lowest.run_id = runs.run_id
WHERE isfinite(runs.learning_rate) AND runs.hidden_units IS NOT NULL AND isfinite(runs.dropout)
GROUP BY ALL
"""
