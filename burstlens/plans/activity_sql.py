"""DuckDB SQL reference implementations of the activity queries.

Each table is exposed as a view of the same name. Timestamps are converted to naive UTC on read.
"""

IS_JUNK_TITLE = """coalesce(
    contains(page_title, '/sandbox') OR page_title IN ('Sandbox', 'Undefined/junk', 'Wiki'), false)
"""
IN_MONTH = "event_timestamp >= TIMESTAMP '2025-08-01' AND event_timestamp < TIMESTAMP '2025-09-01'"
IS_BURST = "rev_cnt >= 15 AND user_cnt >= 2"

ALL_REVISIONS = f"""
SELECT * REPLACE (event_timestamp AT TIME ZONE 'UTC' AS event_timestamp)
FROM edit_history
WHERE event_entity = 'revision' AND page_namespace = 0 AND NOT {IS_JUNK_TITLE}
"""
MONTH_REVISIONS = (
    f"SELECT * FROM ({ALL_REVISIONS}) WHERE {IN_MONTH} AND page_title IS NOT NULL"
)
LABELS = """
SELECT * REPLACE (event_timestamp AT TIME ZONE 'UTC' AS event_timestamp) FROM burst_labels
"""
LATEST_SHEET = f"SELECT * FROM ({LABELS}) WHERE sheet_version = 3"


def binned_revisions_sql(revisions: str, minutes: int = 60) -> str:
    bin_start = f"time_bucket(INTERVAL {minutes} MINUTE, event_timestamp, TIMESTAMP '2025-08-01')"
    return f"""
    SELECT * REPLACE ({bin_start} AS event_timestamp),
           minute(event_timestamp) AS minute_of_hour, event_user_text_historical AS editor
    FROM ({revisions})
    """


def page_traffic_sql(revisions: str, minutes: int = 60) -> str:
    return f"""
    SELECT event_timestamp, page_title, count(*) AS rev_cnt, count(DISTINCT editor) AS user_cnt
    FROM ({binned_revisions_sql(revisions, minutes)}) GROUP BY ALL
    """


def site_stats_sql(revisions: str, minutes: int = 60) -> str:
    return f"""
    SELECT event_timestamp, count(*) AS num_pages, abs(sum(p * ln(p))) AS page_ent,
           sum(rev_cnt)::BIGINT AS rev_vol
    FROM (SELECT *, rev_cnt / sum(rev_cnt) OVER (PARTITION BY event_timestamp) AS p
          FROM ({page_traffic_sql(revisions, minutes)}))
    GROUP BY ALL
    """


def editor_stats_sql(revisions: str, minutes: int = 60) -> str:
    return f"""
    SELECT event_timestamp, page_title, editor,
           count(*) AS user_rev_cnt,
           count(*) FILTER (event_user_is_permanent) AS user_perm_cnt,
           count(*) FILTER (revision_is_identity_revert) AS user_revert_cnt,
           count(*) FILTER (revision_minor_edit) AS user_minor_rev_cnt,
           coalesce(sum(revision_text_bytes_diff), 0)::BIGINT AS user_rev_diff_bytes_tot,
           coalesce(sum(revision_text_bytes), 0)::BIGINT AS user_rev_bytes_tot,
           count(*) FILTER (revision_tags::VARCHAR LIKE '%mobile edit%') AS user_mob_edit,
           count(*) FILTER (revision_tags::VARCHAR LIKE '%mobile web edit%') AS user_web_mob_edit
    FROM ({binned_revisions_sql(revisions, minutes)}) WHERE editor IS NOT NULL GROUP BY ALL
    """


def page_stats_sql(revisions: str, minutes: int = 60) -> str:
    return f"""
    SELECT event_timestamp, page_title,
           abs(sum(p * ln(p))) AS user_ent,
           sum(user_rev_cnt)::BIGINT AS rev_cnt,
           count(*) AS user_cnt,
           max(user_rev_cnt) AS max_cnt_user,
           sum(user_perm_cnt)::BIGINT AS perm_cnt,
           sum(user_revert_cnt)::BIGINT AS revert_cnt,
           sum(user_minor_rev_cnt)::BIGINT AS minor_cnt,
           sum(user_rev_diff_bytes_tot)::BIGINT AS rev_diff_bytes_total,
           sum(user_rev_bytes_tot)::BIGINT AS rev_bytes_total,
           sum(user_mob_edit)::BIGINT AS mob_edits,
           sum(user_web_mob_edit)::BIGINT AS web_mob_edits
    FROM (SELECT *, user_rev_cnt / sum(user_rev_cnt) OVER page_hour AS p
          FROM ({editor_stats_sql(revisions, minutes)})
          WINDOW page_hour AS (PARTITION BY event_timestamp, page_title))
    GROUP BY ALL
    """


def minute_counts_sql(revisions: str) -> str:
    """Build SQL that counts revisions independently for all 60 minutes of each page-hour."""
    return f"""
    SELECT event_timestamp, page_title, m::INTEGER AS minute_of_hour,
           len([t FOR t IN minutes IF t = m]) AS minute_cnt,
           len([t FOR t IN minutes IF t BETWEEN m - 9 AND m]) AS trailing_cnt
    FROM (SELECT event_timestamp, page_title, list(minute_of_hour) AS minutes
          FROM ({binned_revisions_sql(revisions)}) GROUP BY ALL), range(60) AS clock(m)
    """


def max_burst_sql(revisions: str) -> str:
    return f"""
    SELECT event_timestamp, page_title, max(trailing_cnt) AS max_burst
    FROM ({minute_counts_sql(revisions)}) GROUP BY ALL
    """


ARTICLE_REVISIONS = f"""
SELECT revision_id AS rev_id, event_timestamp, page_id, page_title, page_is_deleted,
       event_user_text_historical, event_user_is_permanent, revision_is_identity_revert,
       revision_minor_edit, revision_text_bytes, revision_text_bytes_diff,
       coalesce(string_split(nullif(revision_tags, ''), ','), []) AS revision_tags
FROM ({ALL_REVISIONS}) WHERE {IN_MONTH}
"""

SITE_HOURLY_STATS = site_stats_sql(MONTH_REVISIONS)
EDITOR_HOURLY_STATS = editor_stats_sql(MONTH_REVISIONS)
PAGE_HOURLY_STATS = page_stats_sql(MONTH_REVISIONS)
MAX_BURST_PER_HOUR = max_burst_sql(MONTH_REVISIONS)
BURSTS = f"SELECT * FROM ({PAGE_HOURLY_STATS}) WHERE {IS_BURST}"

PAGE_COUNTS_BY_WIDTH = f"""
WITH revisions AS (
    SELECT *, date_trunc('day', min(event_timestamp) OVER ())::TIMESTAMP AS origin
    FROM ({MONTH_REVISIONS}) WHERE page_id IS NOT NULL)
SELECT width_minutes, time_bucket(to_minutes(width_minutes), event_timestamp, origin) AS bin_start,
       page_id, count(*) AS revision_count,
       count(DISTINCT coalesce(event_user_text_historical, '')) AS num_unique_users
FROM revisions, (VALUES (15), (420), (1440)) AS widths(width_minutes)
GROUP BY ALL
"""

TOP_PAGES_PER_HOUR = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (same_hour ORDER BY rev_cnt DESC, page_title)::INTEGER AS page_rank,
           rev_cnt / sum(rev_cnt) OVER same_hour AS site_share
    FROM ({page_traffic_sql(MONTH_REVISIONS)})
    WINDOW same_hour AS (PARTITION BY event_timestamp))
SELECT event_timestamp, page_title, page_rank, rev_cnt,
       rev_cnt / sum(rev_cnt) OVER (PARTITION BY event_timestamp) AS top_share, site_share
FROM ranked WHERE page_rank <= 25
"""

BURST_TRAFFIC_SHARE = f"""
SELECT event_timestamp, page_title, rev_cnt, user_cnt, editor AS top_editor,
       user_rev_cnt / rev_cnt AS top_editor_share, rev_vol, rev_cnt / rev_vol AS page_share
FROM ({BURSTS})
JOIN ({EDITOR_HOURLY_STATS}) USING (event_timestamp, page_title)
JOIN ({SITE_HOURLY_STATS}) USING (event_timestamp)
QUALIFY row_number() OVER (
    PARTITION BY event_timestamp, page_title ORDER BY user_rev_cnt DESC, editor) = 1
"""

BURSTS_WITHOUT_BOTS = f"""
SELECT event_timestamp, page_title, count(*) AS rev_cnt, count(DISTINCT editor) AS user_cnt,
       count(*) FILTER (human) AS human_rev_cnt,
       count(DISTINCT editor) FILTER (human) AS human_user_cnt,
       human_rev_cnt >= 15 AND human_user_cnt >= 2 AS still_burst
FROM (SELECT *, coalesce(event_user_is_bot_by_historical, '') = '' AS human
      FROM ({binned_revisions_sql(MONTH_REVISIONS)}) WHERE editor IS NOT NULL)
GROUP BY event_timestamp, page_title HAVING {IS_BURST}
"""

BURST_MINUTE_COUNTS = f"""
SELECT * FROM ({minute_counts_sql(MONTH_REVISIONS)})
SEMI JOIN ({BURSTS}) USING (event_timestamp, page_title)
"""

FIRST_BURST_PER_PAGE = f"""
SELECT page_title, event_timestamp AS first_burst, max(event_timestamp) OVER page AS last_burst,
       rev_cnt, user_cnt, count(*) OVER page AS burst_hours
FROM ({BURSTS})
WINDOW page AS (PARTITION BY page_title)
QUALIFY event_timestamp = min(event_timestamp) OVER page
"""

BURST_THRESHOLD_SWEEP = f"""
WITH events AS (
    SELECT DISTINCT event_timestamp, page_title, label FROM ({LATEST_SHEET}) WHERE label = 'EVENT'),
page_hours AS (
    SELECT * FROM ({PAGE_HOURLY_STATS}) LEFT JOIN events USING (event_timestamp, page_title)),
rules AS (
    SELECT * FROM (SELECT unnest([5, 10, 15, 20, 30, 50]) AS min_revs),
                  (SELECT unnest([1, 2, 3, 5]) AS min_editors))
SELECT min_revs, min_editors, count(page_title) AS candidates,
       count(DISTINCT page_title) AS candidate_pages, count(label) AS events_caught
FROM rules LEFT JOIN page_hours ON rev_cnt >= min_revs AND user_cnt >= min_editors
GROUP BY ALL
"""

# Exact baselines for the two approximate queries.
EXACT_DAILY_REACH = f"""
WITH revisions AS (SELECT *, event_timestamp::DATE AS edit_date FROM ({binned_revisions_sql(MONTH_REVISIONS)}))
SELECT event_date,
       count(*) FILTER (edit_date = event_date) AS revisions,
       count(DISTINCT page_title) FILTER (edit_date = event_date) AS day_pages,
       count(DISTINCT editor) FILTER (edit_date = event_date) AS day_editors,
       count(DISTINCT page_title) AS month_pages,
       count(DISTINCT editor) AS month_editors
FROM (SELECT DISTINCT edit_date AS event_date FROM revisions)
JOIN revisions ON edit_date <= event_date
GROUP BY ALL
"""
EXACT_PAGE_TOTALS = f"""
SELECT page_title, count(*) AS revisions FROM ({MONTH_REVISIONS}) GROUP BY ALL
"""
