"""DuckDB SQL scoring and evaluation queries, using a recursive CTE for tree traversal."""

from burstlens.operators.features import FEATURES
from burstlens.plans.activity_sql import BURSTS, IN_MONTH
from burstlens.plans.features_sql import (
    BURST_FEATURES,
    HOLDOUT_SPLIT_ROWS,
    THREE_WAY_SPLIT_ROWS,
    all_features_sql,
    time_series_folds_sql,
)

SERVED_TREES = """
SELECT * FROM model_trees WHERE model_name = 'random-forest'
QUALIFY model_version = max(model_version) OVER ()
"""

_CONFUSION_COUNTS = """
count(*) FILTER (prediction = 1 AND target = 1) AS tp,
count(*) FILTER (prediction = 1 AND target = 0) AS fp,
count(*) FILTER (prediction = 0 AND target = 1) AS fn,
count(*) FILTER (prediction = 0 AND target = 0) AS tn
"""
_METRICS = """
if(tp + fp = 0, 0, tp / (tp + fp)) AS "precision",
if(tp + fn = 0, 0, tp / (tp + fn)) AS recall,
if(fp + tn = 0, NULL, fp / (fp + tn)) AS fpr,
if(tp + fn = 0, 0, tp / (tp + fn)) AS tpr,
if(tp + fp + fn = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1,
(tp + tn) / (tp + fp + fn + tn) AS accuracy
"""


def scores_sql(rows: str, trees: str = SERVED_TREES) -> str:
    feature_exprs = ", ".join(f"{name}::DOUBLE" for name in FEATURES)
    return f"""
    WITH RECURSIVE
    examples AS MATERIALIZED (
        SELECT *, row_number() OVER () AS example, [{feature_exprs}] AS inputs FROM ({rows})),
    nodes AS MATERIALIZED (
        SELECT tree_id, model_name, model_version, unnest(range(len(threshold))) AS node,
               list_position({list(FEATURES)}, unnest(split_feature)) AS feature,
               unnest(threshold) AS threshold, unnest(left_child) AS left_child,
               unnest(right_child) AS right_child, unnest(event_share) AS event_share
        FROM ({trees})),
    visits AS (
        SELECT example, tree_id, node FROM examples, nodes WHERE node = 0
        UNION ALL
        SELECT example, tree_id, if(inputs[feature] <= threshold, left_child, right_child)
        FROM visits JOIN nodes USING (tree_id, node) JOIN examples USING (example)
        WHERE left_child >= 0)
    SELECT * EXCLUDE (example, inputs), (probability > 0.5)::INTEGER AS prediction
    FROM examples JOIN (
        SELECT example, model_name, model_version, round(favg(event_share), 14) AS probability
        FROM visits JOIN nodes USING (tree_id, node) WHERE left_child < 0 GROUP BY ALL)
    USING (example)
    """


_TEST_ROWS = f"SELECT * FROM ({HOLDOUT_SPLIT_ROWS}) WHERE split = 'test'"

SCORE_HISTORY_BURSTS = f"""
SELECT event_timestamp, page_title, model_version, probability, prediction
FROM ({scores_sql(BURST_FEATURES)})
"""

EVALUATE_STORED_MODELS = f"""
SELECT *, {_METRICS}
FROM (SELECT model_name, model_version, {_CONFUSION_COUNTS}
      FROM ({scores_sql(_TEST_ROWS, "FROM model_trees")}) GROUP BY ALL)
"""

STORED_MODEL_LOG_LOSS = f"""
SELECT model_name, model_version, split, count(*) AS row_count, sum(target)::BIGINT AS event_count,
       sum(-3 * target * ln(p) - (1 - target) * ln(1 - p)) / count(*) AS weighted_loss
FROM (SELECT *, greatest(1e-7, least(1 - 1e-7, probability)) AS p
      FROM ({scores_sql(THREE_WAY_SPLIT_ROWS, "FROM model_trees")}))
GROUP BY ALL
"""

DECISION_THRESHOLD_SWEEP = f"""
WITH decided AS (
    SELECT pct::INTEGER AS threshold_pct, target, (probability >= pct / 100)::INTEGER AS prediction
    FROM ({scores_sql(_TEST_ROWS)}), range(5, 100, 5) AS thresholds(pct))
SELECT threshold_pct, tp, fp, fn, tn, "precision", recall, f1, fpr
FROM (SELECT *, {_METRICS} FROM (SELECT threshold_pct, {_CONFUSION_COUNTS} FROM decided GROUP BY ALL))
"""

FOLD_METRIC_SUMMARY = f"""
WITH labelled AS MATERIALIZED ({HOLDOUT_SPLIT_ROWS}),
tested AS (
    SELECT label_id, fold FROM ({time_series_folds_sql("FROM labelled")}) WHERE fold_role = 'test'
    UNION ALL SELECT label_id, -1 FROM labelled WHERE split = 'test'),
measured AS (
    SELECT model_name, model_version, fold, {_METRICS}
    FROM (SELECT model_name, model_version, fold, {_CONFUSION_COUNTS}
          FROM ({scores_sql("FROM labelled JOIN tested USING (label_id)", "FROM model_trees")})
          GROUP BY ALL))
SELECT model_name, model_version, metric,
       (count(score) FILTER (fold >= 0))::INTEGER AS scored_folds,
       avg(score) FILTER (fold >= 0) AS fold_mean,
       stddev_pop(score) FILTER (fold >= 0) AS fold_std,
       max(score) FILTER (fold < 0) AS holdout_value
FROM measured
UNPIVOT INCLUDE NULLS (score FOR metric IN ("precision", recall, fpr, tpr, f1, accuracy))
GROUP BY ALL HAVING max(fold) >= 0
"""

BEST_MODEL_PER_METRIC = f"""
WITH tied AS (
    SELECT * FROM ({FOLD_METRIC_SUMMARY}) WHERE fold_mean IS NOT NULL
    WINDOW rivals AS (PARTITION BY metric)
    QUALIFY abs(fold_mean - if(metric = 'fpr', min(fold_mean) OVER rivals,
                                               max(fold_mean) OVER rivals)) <= 1e-9)
SELECT metric, model_name, model_version, fold_mean, fold_std, holdout_value,
       (count(*) OVER (PARTITION BY metric))::INTEGER AS tied_models
FROM tied
QUALIFY row_number() OVER (PARTITION BY metric ORDER BY model_name, model_version) = 1
"""

_SIMULATED_FEED_REVISIONS = f"""
SELECT * REPLACE (
    regexp_matches(revision_tags, 'mw-undo|mw-rollback|mw-manual-revert')
        AS revision_is_identity_revert)
FROM (SELECT * REPLACE (event_timestamp AT TIME ZONE 'UTC' AS event_timestamp) FROM edit_history)
WHERE event_entity = 'revision' AND page_namespace = 0 AND page_title IS NOT NULL AND {IN_MONTH}
  AND coalesce(event_user_is_bot_by_historical, '') = ''
"""
_SERVING_BURST_FEATURES = f"""
FROM ({all_features_sql(_SIMULATED_FEED_REVISIONS, BURSTS, "TIMESTAMP '2025-08-01'", 744, memory=16)})
WHERE rev_cnt_cur >= 15 AND user_count_cur >= 2
"""
_FEATURE_VECTOR = f"[{', '.join(f'{name}::DOUBLE' for name in FEATURES)}]"
TRAINING_SERVING_SKEW = f"""
SELECT event_timestamp, page_title, dump.probability, dump.prediction, dump_values,
       live_values IS NOT NULL AS still_hot, live_values, live.probability AS live_probability,
       live.prediction AS live_prediction
FROM (SELECT *, {_FEATURE_VECTOR} AS dump_values FROM ({scores_sql(BURST_FEATURES)})) AS dump
LEFT JOIN (SELECT *, {_FEATURE_VECTOR} AS live_values FROM ({scores_sql(_SERVING_BURST_FEATURES)})) AS live
USING (event_timestamp, page_title)
"""
