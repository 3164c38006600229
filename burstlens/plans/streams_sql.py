"""DuckDB batch queries that reproduce the final state of each streaming query."""

from burstlens.plans.activity_sql import (
    IS_BURST,
    minute_counts_sql,
    page_stats_sql,
    site_stats_sql,
    page_traffic_sql,
)
from burstlens.plans.evaluation_sql import scores_sql
from burstlens.plans.feeds_sql import has_tag_sql, landed, tag_set_sql
from burstlens.plans.live_sql import (
    PREDICTION_COLUMNS,
    live_features_sql,
    first_creations,
)

_WITHIN_HORIZON = "meta_dt <= rev_timestamp + INTERVAL 16 HOUR"
_WITHIN_JOIN_WINDOW = "meta_dt BETWEEN event_timestamp - INTERVAL 16 HOUR AND event_timestamp + INTERVAL 16 HOUR"

COUNTED_REVISIONS = f"""
SELECT *, NULL::BOOLEAN AS revision_is_identity_revert, NULL::BIGINT AS revision_text_bytes_diff,
       NULL::VARCHAR AS revision_tags
FROM ({first_creations(f"FROM ({landed('revisioncreate')}) WHERE {_WITHIN_HORIZON}")})
"""

STREAM_HOT_PAGES = (
    f"SELECT * FROM ({page_traffic_sql(COUNTED_REVISIONS)}) WHERE {IS_BURST}"
)
STREAM_SITE_STATS = site_stats_sql(COUNTED_REVISIONS)

_WITHIN_GRACE_PERIOD = (
    "meta_dt <= date_trunc('hour', rev_timestamp) + INTERVAL 90 MINUTE"
)
_FINALIZED_REVISIONS = first_creations(
    f"FROM ({landed('revisioncreate')}) WHERE {_WITHIN_GRACE_PERIOD}"
)
STREAM_SETTLED_HOT_PAGES = (
    f"SELECT * FROM ({page_traffic_sql(_FINALIZED_REVISIONS)}) WHERE {IS_BURST}"
)

STREAM_FIRST_ALERT = f"""
WITH RECURSIVE hot AS MATERIALIZED ({STREAM_HOT_PAGES}),
alerts AS (
    SELECT page_title, min(event_timestamp) AS event_timestamp FROM hot GROUP BY page_title
    UNION ALL
    SELECT page_title, min(hot.event_timestamp) FROM alerts JOIN hot USING (page_title)
    WHERE hot.event_timestamp >= alerts.event_timestamp + INTERVAL 16 HOUR GROUP BY page_title)
SELECT page_title, event_timestamp AS alert_hour, rev_cnt, user_cnt
FROM alerts JOIN hot USING (page_title, event_timestamp)
"""

STREAM_LATE_REVISIONS = f"""
WITH arrivals AS (
    SELECT date_trunc('hour', rev_timestamp) AS event_timestamp, meta_dt, {_WITHIN_HORIZON} AS in_time,
           row_number() OVER (PARTITION BY rev_id, {_WITHIN_HORIZON} ORDER BY meta_dt, meta_id) AS turn
    FROM ({landed("revisioncreate")}))
SELECT event_timestamp,
       count(*) FILTER (in_time AND turn = 1) AS counted,
       count(*) FILTER (in_time AND turn = 1 AND meta_dt >= event_timestamp + INTERVAL 1 HOUR)
           AS counted_late,
       count(*) FILTER (in_time AND turn > 1) AS repeats,
       count(*) FILTER (NOT in_time) AS discarded
FROM arrivals GROUP BY ALL
"""

STREAM_PAGE_STATS_UPSERT = f"""
SELECT event_timestamp, page_title, rev_cnt, user_cnt, max_cnt_user, user_ent, perm_cnt, minor_cnt,
       rev_bytes_total
FROM ({page_stats_sql(COUNTED_REVISIONS)})
"""

STREAM_MAX_BURST = f"""
SELECT event_timestamp, page_title, sum(minute_cnt)::BIGINT AS rev_cnt,
       max(trailing_cnt) AS max_burst,
       first(minute_of_hour ORDER BY trailing_cnt DESC, minute_of_hour) AS peak_minute
FROM ({minute_counts_sql(COUNTED_REVISIONS)}) GROUP BY ALL
"""

STREAM_JOIN_FEEDS = f"""
WITH counted AS MATERIALIZED ({COUNTED_REVISIONS})
SELECT rev_id, event_timestamp, page_title, event_user_text_historical AS editor,
       coalesce(tags, []) AS revision_tags, {has_tag_sql("coalesce(tags, [])")} AS is_revert, bytes_diff
FROM counted
LEFT JOIN (
    SELECT rev_id, {tag_set_sql("tags")} AS tags
    FROM counted JOIN ({landed("recenttags")}) USING (rev_id) WHERE {_WITHIN_JOIN_WINDOW} GROUP BY rev_id)
USING (rev_id)
LEFT JOIN (
    SELECT rev_id, length_new - length_old AS bytes_diff
    FROM counted JOIN ({landed("recentchange")}) ON rev_id = revision_new WHERE {_WITHIN_JOIN_WINDOW}
    QUALIFY row_number() OVER (PARTITION BY rev_id ORDER BY meta_dt, meta_id) = 1)
USING (rev_id)
"""

_MAX_EVENT_TIME = """(
    SELECT max(meta_dt) AT TIME ZONE 'UTC'
    FROM (SELECT meta_dt FROM revisioncreate UNION ALL SELECT meta_dt FROM recentchange
          UNION ALL SELECT meta_dt FROM recenttags))
"""
STREAM_SCORE_LOOKBACK = f"""
SELECT {PREDICTION_COLUMNS} FROM ({scores_sql(live_features_sql(_MAX_EVENT_TIME))})
"""
