"""DuckDB SQL for the labeling queries."""

from burstlens.plans.activity_sql import (
    ALL_REVISIONS,
    IN_MONTH,
    LABELS,
    LATEST_SHEET,
    MONTH_REVISIONS,
    PAGE_HOURLY_STATS,
)

IS_VALID_LABEL = (
    "label IN ('EVENT', 'EDIT_WAR', 'VANDALISM', 'NONE', 'MOVED_OR_DELETED')"
)
IS_CANDIDATE = "revision_count >= 15 AND num_unique_users >= 2"
HAS_KEY = "event_timestamp IS NOT NULL AND page_title IS NOT NULL"


def page_counts_sql(revisions: str) -> str:
    order_by = "edited, revision_id NULLS FIRST"
    return f"""
    SELECT *, 'https://en.wiki.example/w/index.php?title=' || page_title
              || '&action=history&offset=&limit=500' AS page_url
    FROM (
        SELECT date_trunc('hour', edited) AS event_timestamp, page_id, count(*) AS revision_count,
               first(page_title ORDER BY {order_by}, page_title)
                   FILTER (page_title IS NOT NULL) AS page_title,
               last(page_is_deleted ORDER BY {order_by}, page_is_deleted)
                   FILTER (page_is_deleted IS NOT NULL) AS page_is_deleted,
               count(DISTINCT coalesce(event_user_text_historical, '')) AS num_unique_users
        FROM (SELECT * RENAME (event_timestamp AS edited) FROM ({revisions}))
        WHERE page_id IS NOT NULL GROUP BY 1, 2)
    """


def worklist_sql(revisions: str, sheet_version: int) -> str:
    return f"""
    WITH verdicts AS (
        SELECT * FROM ({LABELS}) WHERE sheet_version = {sheet_version}
        QUALIFY label_id = max(label_id) OVER (PARTITION BY event_timestamp, page_title))
    SELECT counts.*, coalesce(label, '') AS label, coalesce(second_class, '') AS second_class,
           coalesce(label_comment, '') AS label_comment
    FROM ({page_counts_sql(revisions)}) AS counts
    LEFT JOIN verdicts USING (event_timestamp, page_title)
    WHERE {IS_CANDIDATE}
    """


HOURLY_PAGE_COUNTS = page_counts_sql(ALL_REVISIONS)
LABELING_WORKLIST = worklist_sql(ALL_REVISIONS, sheet_version=2)

LABEL_SHEET_CSV_EXCHANGE = f"""
SELECT label_id, sheet_version, event_timestamp, nullif(page_title, '') AS page_title, page_id,
       nullif(label, '') AS label, nullif(second_class, '') AS second_class,
       nullif(label_comment, '') AS label_comment
FROM ({LABELS})
"""

VALIDATE_LABELS = f"""
SELECT label_id, event_timestamp, page_title, label,
       CASE WHEN label IS NULL OR label = '' THEN 'blank'
            WHEN NOT {IS_VALID_LABEL} THEN 'typo'
            WHEN NOT ({HAS_KEY}) THEN 'no_key'
            WHEN NOT ({IN_MONTH}) THEN 'out_of_range'
            WHEN rev_cnt IS NULL THEN 'no_revisions'
            WHEN event_timestamp < TIMESTAMP '2025-08-01 05:00:00' THEN 'warm_up'
            ELSE 'ok' END AS status,
       CASE WHEN label = 'EVENT' THEN 1 WHEN {IS_VALID_LABEL} THEN 0 END AS target,
       {HAS_KEY} AND count(*) OVER (PARTITION BY event_timestamp, page_title) > 1 AS repeated_key
FROM ({LATEST_SHEET}) LEFT JOIN ({PAGE_HOURLY_STATS}) USING (event_timestamp, page_title)
"""

LABEL_KEY_OVERLAP = f"""
WITH wanted AS (
    SELECT sheet_version, event_timestamp, page_title
    FROM ({HOURLY_PAGE_COUNTS}), (SELECT DISTINCT sheet_version FROM burst_labels)
    WHERE {IS_CANDIDATE} AND {HAS_KEY}),
given AS (SELECT sheet_version, event_timestamp, page_title FROM ({LABELS}) WHERE {HAS_KEY})
SELECT *, 'carried' AS status FROM (FROM wanted INTERSECT FROM given)
UNION ALL SELECT *, 'stale' FROM (FROM given EXCEPT FROM wanted)
UNION ALL SELECT *, 'new' FROM (FROM wanted EXCEPT FROM given)
"""

MERGE_LABEL_SHEETS = f"""
SELECT event_timestamp, page_title, label_id, sheet_version,
       min(sheet_version) OVER page_hour AS first_version, label, second_class, label_comment,
       count(DISTINCT label) OVER page_hour > 1 AS disputed
FROM ({LABELS}) WHERE {IS_VALID_LABEL} AND {HAS_KEY}
WINDOW page_hour AS (PARTITION BY event_timestamp, page_title)
QUALIFY row_number() OVER (page_hour ORDER BY sheet_version DESC, label_id DESC) = 1
"""

LABELED_PAGE_HISTORY = f"""
WITH sheet AS ({LATEST_SHEET})
SELECT revision_id, event_timestamp, page_id, page_title, event_user_text_historical,
       event_comment, revision_text_bytes_diff, revision_tags,
       EXISTS (FROM sheet WHERE sheet.page_title = edits.page_title
               AND sheet.event_timestamp = date_trunc('hour', edits.event_timestamp))
           AS in_labeled_hour
FROM ({MONTH_REVISIONS}) AS edits
WHERE page_title IN (SELECT page_title FROM sheet)
"""
