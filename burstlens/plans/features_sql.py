"""DuckDB SQL for the feature, split and scaling queries, computed from zero-filled panels."""

from burstlens.operators.features import FEATURES, TREND_FEATURES
from burstlens.plans.activity_sql import (
    BURSTS,
    LATEST_SHEET,
    MONTH_REVISIONS,
    page_stats_sql,
    max_burst_sql,
    site_stats_sql,
)
from burstlens.plans.dumps_sql import COMBINED_REVISIONS
from burstlens.plans.labeling_sql import IS_VALID_LABEL
from burstlens.plans.panels_sql import (
    SERIES_WINDOWS,
    ewm_sql,
    moment_exprs,
    dense_panel_sql,
)

FEATURE_LIST = ", ".join(FEATURES)


def profile_features_sql(revisions: str, page_hours: str) -> str:
    return f"""
    SELECT event_timestamp, page_title,
           num_pages::DOUBLE AS num_pages_cur, page_ent AS page_ent_cur,
           rev_vol::DOUBLE AS rev_vol_cur, rev_vol / num_pages AS avg_rev_per_page_cur,
           rev_cnt::DOUBLE AS rev_cnt_cur, user_cnt::DOUBLE AS user_count_cur,
           user_ent AS user_ent_cur, max_cnt_user::DOUBLE AS max_user_edits_cur,
           perm_cnt / rev_cnt AS perm_revs_pct, revert_cnt / rev_cnt AS revert_revs_pct,
           minor_cnt / rev_cnt AS minor_revs_pct, web_mob_edits / rev_cnt AS web_mob_revs_pct,
           mob_edits / rev_cnt AS mob_revs_pct,
           rev_diff_bytes_total / rev_cnt AS rev_diff_avg_bytes,
           rev_bytes_total / rev_cnt AS rev_avg_bytes_tot, rev_cnt / rev_vol AS page_share_cur,
           contains(page_title, strftime(event_timestamp, '%Y')) AS cur_yr_in_title,
           max_burst::DOUBLE AS max_burst_cur
    FROM ({page_stats_sql(revisions)})
    SEMI JOIN ({page_hours}) USING (event_timestamp, page_title)
    JOIN ({site_stats_sql(revisions)}) USING (event_timestamp)
    JOIN ({max_burst_sql(revisions)}) USING (event_timestamp, page_title)
    """


def all_features_sql(
    revisions: str,
    page_hours: str,
    start: str,
    num_hours: int,
    memory: int | None = None,
) -> str:
    """Build SQL for all features of ``page_hours``, over ``num_hours`` hours from ``start``.

    If set, ``memory`` limits the exponentially weighted statistics to that many trailing hours.
    """
    lags = ", ".join(
        f"""(lag(rev_cnt, {k}) OVER series)::DOUBLE AS count_{k}hr_lag,
            (rev_cnt - lag(rev_cnt, {k}) OVER series) / {k} AS count_{k}hr_slope"""
        for k in (1, 2, 3)
    )
    moments = ", ".join(
        f"{sql} AS roll_count_{key}" for key, sql in moment_exprs("rev_cnt").items()
    )
    return f"""
    WITH described AS MATERIALIZED ({revisions}),
    wanted AS MATERIALIZED ({page_hours}),
    stats AS MATERIALIZED (
        SELECT * FROM ({page_stats_sql("FROM described")}) SEMI JOIN wanted USING (page_title)),
    panel AS MATERIALIZED ({dense_panel_sql("stats", start, num_hours)}),
    rolled AS MATERIALIZED (
        SELECT * FROM (
            SELECT event_timestamp, page_title, step, {lags}, {moments},
                   avg(rev_cnt) OVER six AS roll_count_mean,
                   avg(user_ent) OVER six AS roll_user_ent_mean,
                   avg(user_cnt) OVER six AS roll_user_count_mean,
                   avg(revert_cnt) OVER six AS roll_revert_count_mean
            FROM panel {SERIES_WINDOWS})
        SEMI JOIN wanted USING (event_timestamp, page_title)
        WHERE step >= 5),
    weighted AS (
        SELECT event_timestamp, page_title,
               rev_cnt_mean AS ema_count_mean, rev_cnt_var AS ema_count_var
        FROM ({ewm_sql("rolled", memory)}))
    SELECT event_timestamp, page_title, {FEATURE_LIST}
    FROM ({profile_features_sql("FROM described", "FROM wanted")})
    JOIN rolled USING (event_timestamp, page_title)
    JOIN weighted USING (event_timestamp, page_title)
    """


def _month_features_sql(page_hours: str) -> str:
    return all_features_sql(MONTH_REVISIONS, page_hours, "TIMESTAMP '2025-08-01'", 744)


def _compressed_feature_sql(name: str) -> str:
    if name.endswith("_slope") or name == "rev_diff_avg_bytes":
        return f"tanh({name})"
    passthrough = (
        "rev_cnt_cur",
        "rev_avg_bytes_tot",
        "cur_yr_in_title",
        "max_burst_cur",
    )
    if name in passthrough or "_ent_" in name or name.endswith("_pct"):
        return f"{name}::DOUBLE"
    return f"CASE WHEN 1 + {name} < 1e-9 THEN 0 ELSE ln(1 + {name}) END"


def _scaled_features_sql(center_agg: str, scale_agg: str) -> str:
    """Build SQL that centers and scales features using statistics from the training split.

    Both arguments are aggregate templates with ``{0}`` as the placeholder for the feature name.
    """
    train_stats = ", ".join(
        f"{center_agg.format(name)} AS {name}_centre, {scale_agg.format(name)} AS {name}_spread"
        for name in FEATURES
    )
    scaled_columns = ", ".join(
        f"({name} - {name}_centre) / if({name}_spread < 1e-9, 1, {name}_spread) AS {name}"
        for name in FEATURES
    )
    return f"""
    WITH compressed AS MATERIALIZED (
        SELECT label_id, split, target, {COMPRESSED_FEATURE_LIST} FROM ({HOLDOUT_SPLIT_ROWS}))
    SELECT label_id, split, target, {scaled_columns}
    FROM compressed, (SELECT {train_stats} FROM compressed WHERE split = 'train' HAVING count(*) > 0)
    """


BURST_FEATURES = _month_features_sql(BURSTS)
BURST_PROFILE_FEATURES = profile_features_sql(MONTH_REVISIONS, BURSTS)
BURST_TREND_FEATURES = f"""
SELECT event_timestamp, page_title, {", ".join(TREND_FEATURES)} FROM ({BURST_FEATURES})
"""

TRAINING_FEATURES = f"""
SELECT label_id, event_timestamp, page_title, (label = 'EVENT')::INTEGER AS target, {FEATURE_LIST}
FROM ({LATEST_SHEET}) JOIN ({_month_features_sql(LATEST_SHEET)}) USING (event_timestamp, page_title)
WHERE {IS_VALID_LABEL}
"""

_TWO_MONTH_REVISIONS = f"""
{COMBINED_REVISIONS} AND event_timestamp >= '2025-08-01' AND event_timestamp < '2025-10-01'
"""
EXTEND_TRAINING_TABLE = f"""
SELECT label_id, event_timestamp, page_title, (label = 'EVENT')::INTEGER AS target, {FEATURE_LIST},
       label_id NOT IN (SELECT label_id FROM ({TRAINING_FEATURES})) AS is_new
FROM ({LATEST_SHEET})
JOIN ({all_features_sql(_TWO_MONTH_REVISIONS, LATEST_SHEET, "TIMESTAMP '2025-08-01'", 1464)})
USING (event_timestamp, page_title)
WHERE {IS_VALID_LABEL}
"""

RELOAD_FEATURE_TABLE = f"""
SELECT label_id, event_timestamp, page_title, target,
       [{", ".join(f"{name}::DOUBLE" for name in FEATURES)}] AS features
FROM ({TRAINING_FEATURES})
"""

_NUMBERED_ROWS = f"""
SELECT *, row_number() OVER (ORDER BY event_timestamp, page_title, label_id) - 1 AS row_pos,
       count(*) OVER () AS n
FROM ({TRAINING_FEATURES})
"""
HOLDOUT_SPLIT_ROWS = f"""
SELECT *, if(row_pos < n - ceil(n / 5), 'train', 'test') AS split FROM ({_NUMBERED_ROWS})
"""
THREE_WAY_SPLIT_ROWS = f"""
SELECT *, 0.2::DOUBLE + 0.1::DOUBLE AS share, ceil(n * share) AS held,
       CASE WHEN row_pos < n - held THEN 'train'
            WHEN row_pos < n - ceil(held * (0.1::DOUBLE / share)) THEN 'val'
            ELSE 'test' END AS split
FROM ({_NUMBERED_ROWS})
"""

_SPLIT_COLUMNS = "label_id, event_timestamp, page_title, target, row_pos, split"
HOLDOUT_SPLIT = f"SELECT {_SPLIT_COLUMNS} FROM ({HOLDOUT_SPLIT_ROWS})"
TRAIN_VAL_TEST_SPLIT = f"SELECT {_SPLIT_COLUMNS} FROM ({THREE_WAY_SPLIT_ROWS})"


def time_series_folds_sql(split_rows: str) -> str:
    return f"""
    SELECT fold::INTEGER AS fold, label_id, row_pos, target,
           if(row_pos < m - (5 - fold) * (m // 6), 'train', 'test') AS fold_role
    FROM (SELECT *, count(*) OVER () AS m FROM ({split_rows}) WHERE split = 'train'),
         range(5) AS folds(fold)
    WHERE m >= 6 AND row_pos < m - (4 - fold) * (m // 6)
    """


TIME_SERIES_FOLDS = time_series_folds_sql(HOLDOUT_SPLIT_ROWS)

COMPRESSED_FEATURE_LIST = ", ".join(
    f"{_compressed_feature_sql(name)} AS {name}" for name in FEATURES
)
COMPRESS_FEATURES = (
    f"SELECT label_id, target, {COMPRESSED_FEATURE_LIST} FROM ({TRAINING_FEATURES})"
)
STANDARD_SCALE_FEATURES = _scaled_features_sql("avg({0})", "stddev_pop({0})")
ROBUST_SCALE_FEATURES = _scaled_features_sql(
    "median({0})", "quantile_cont({0}, 0.75) - quantile_cont({0}, 0.25)"
)
