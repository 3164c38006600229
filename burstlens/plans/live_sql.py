"""DuckDB SQL for the live-run queries. Each run is expressed as a separate query."""

from collections.abc import Callable

from burstlens.plans.activity_sql import IS_BURST, page_stats_sql
from burstlens.plans.evaluation_sql import scores_sql
from burstlens.plans.features_sql import (
    COMPRESSED_FEATURE_LIST,
    FEATURE_LIST,
    TRAINING_FEATURES,
    all_features_sql,
)
from burstlens.plans.feeds_sql import has_tag_sql, landed, merged, tag_set_sql

_LIVE_RUN = "TIMESTAMP '2025-10-06 22:30:00'"
_NEXT_LIVE_RUN = "TIMESTAMP '2025-10-07 02:00:00'"

PREDICTION_COLUMNS = (
    "as_of, event_timestamp, page_title, rev_cnt_cur, probability, prediction"
)


def first_creations(create_events: str) -> str:
    return f"""
    SELECT rev_id, rev_timestamp AS event_timestamp, page_id, page_title,
           performer_user_text AS event_user_text_historical,
           coalesce(NOT list_contains(performer_user_groups, 'temp'), false)
               AS event_user_is_permanent,
           rev_minor_edit AS revision_minor_edit, rev_len AS revision_text_bytes
    FROM ({create_events})
    QUALIFY row_number() OVER (PARTITION BY rev_id ORDER BY meta_dt, meta_id) = 1
    """


def live_revisions_sql(as_of: str, table_sql: Callable[[str], str] = landed) -> str:
    cutoff = f"{as_of} - INTERVAL 16 HOUR"
    in_lookback = f"rev_timestamp >= {cutoff} AND rev_timestamp < {as_of}"
    return f"""
    SELECT rev_id, event_timestamp, page_id, page_title, event_user_text_historical,
           event_user_is_permanent, {has_tag_sql("coalesce(tags, [])")} AS revision_is_identity_revert,
           revision_minor_edit, revision_text_bytes, revision_text_bytes_diff,
           coalesce(tags, []) AS revision_tags
    FROM ({first_creations(f"FROM ({table_sql('revisioncreate')}) WHERE {in_lookback}")})
    LEFT JOIN (
        SELECT rev_id, {tag_set_sql("tags")} AS tags FROM ({table_sql("recenttags")})
        WHERE rev_timestamp >= {cutoff} GROUP BY rev_id) USING (rev_id)
    LEFT JOIN (
        SELECT revision_new AS rev_id, length_new - length_old AS revision_text_bytes_diff
        FROM ({table_sql("recentchange")}) WHERE meta_dt >= {cutoff}
        QUALIFY row_number() OVER (PARTITION BY revision_new ORDER BY meta_dt, meta_id) = 1)
    USING (rev_id)
    """


def live_features_sql(
    as_of: str, table_sql: Callable[[str], str] = landed, skip_hours: int = 0
) -> str:
    """Build feature SQL for each page's first hot hour at least ``skip_hours`` into the series."""
    start = "(SELECT min(event_timestamp) FROM recent_stats SEMI JOIN hot USING (page_title))"
    return f"""
    WITH recent AS MATERIALIZED ({live_revisions_sql(as_of, table_sql)}),
    recent_stats AS MATERIALIZED ({page_stats_sql("FROM recent")}),
    hot AS (SELECT * FROM recent_stats WHERE {IS_BURST}),
    first_hot AS MATERIALIZED (
        SELECT page_title, min(event_timestamp) AS event_timestamp FROM hot
        WHERE event_timestamp >= {start} + INTERVAL {skip_hours} HOUR GROUP BY page_title)
    SELECT {as_of} AS as_of, * FROM ({all_features_sql("FROM recent", "FROM first_hot", start, 17)})
    """


def _prediction_items_sql(features: str) -> str:
    return f"""
    SELECT page_title, prediction, title, description,
           'https://en.wiki.example/wiki/' || page_title AS url,
           strftime(event_timestamp, '%Y-%m-%d %H:%M:%S+00:00') AS event_timestamp, thumbnail
    FROM ({scores_sql(features)}) LEFT JOIN page_summaries USING (page_title)
    """


def _backtest_features_sql(hour: int) -> str:
    as_of = f"TIMESTAMP '2025-10-06 {hour}:00:00'"
    return live_features_sql(
        as_of, lambda feed: f"FROM ({landed(feed)}) WHERE meta_dt < {as_of}"
    )


LIVE_REVISIONS = live_revisions_sql(_LIVE_RUN)
LIVE_FEATURES = f"SELECT * EXCLUDE (as_of) FROM ({live_features_sql(_LIVE_RUN)})"
LIVE_FEATURES_AFTER_WARM_UP = f"""
SELECT * EXCLUDE (as_of) FROM ({live_features_sql(_LIVE_RUN, skip_hours=5)})
"""
CLASSIFY_AND_PUBLISH = _prediction_items_sql(LIVE_FEATURES)
FEEDS_TO_PUBLISHED_ITEMS = _prediction_items_sql(
    live_features_sql(_NEXT_LIVE_RUN, merged)
)

LIVE_FEATURE_DRIFT = f"""
SELECT feature, avg(x) FILTER (trained) AS train_mean, stddev_pop(x) FILTER (trained) AS train_std,
       avg(x) FILTER (NOT trained) AS live_mean,
       if(train_std < 1e-9, NULL, (live_mean - train_mean) / train_std) AS shift
FROM (SELECT true AS trained, {COMPRESSED_FEATURE_LIST} FROM ({TRAINING_FEATURES})
      UNION ALL SELECT false, {COMPRESSED_FEATURE_LIST} FROM ({LIVE_FEATURES}))
UNPIVOT (x FOR feature IN ({FEATURE_LIST}))
GROUP BY feature
"""

LIVE_HOT_PAGES = f"""
WITH hot AS (
    SELECT date_trunc('hour', edited) AS event_timestamp, page_title,
           first(page_id ORDER BY edited, rev_id) AS page_id, count(*) AS rev_cnt,
           count(DISTINCT event_user_text_historical) AS user_cnt
    FROM (SELECT * RENAME (event_timestamp AS edited) FROM ({LIVE_REVISIONS}))
    GROUP BY 1, 2 HAVING {IS_BURST})
SELECT hot.*, event_timestamp = min(event_timestamp) OVER (PARTITION BY page_title) AS is_first,
       title, description, thumbnail
FROM hot LEFT JOIN page_summaries USING (page_title)
"""

BACKTEST_SCHEDULED_RUNS = f"""
SELECT {PREDICTION_COLUMNS}
FROM ({scores_sql(" UNION ALL ".join(f"({_backtest_features_sql(hour)})" for hour in range(18, 24)))})
"""
