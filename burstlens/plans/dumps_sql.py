"""DuckDB SQL reference implementations of the dump queries. Field indexes are 1-based."""

from burstlens.plans.activity_sql import ALL_REVISIONS, IS_JUNK_TITLE, LATEST_SHEET
from burstlens.plans.labeling_sql import worklist_sql


def _text_field_sql(index: int) -> str:
    return f"nullif(f[{index}], '')"


def _integer_field_sql(index: int) -> str:
    return f"if(regexp_full_match(f[{index}], '-?[0-9]+'), try_cast(f[{index}] AS BIGINT), NULL)"


def _boolean_field_sql(index: int) -> str:
    return f"if(f[{index}] IN ('true', 'false'), f[{index}] = 'true', NULL)"


_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"

PARSED_LINES = f"""
SELECT *, CASE WHEN line_text = '' THEN 'blank'
               WHEN event_timestamp IS NULL THEN 'bad_timestamp'
               WHEN event_entity IS DISTINCT FROM 'revision' THEN 'not_revision'
               WHEN page_namespace IS DISTINCT FROM 0 THEN 'not_article'
               WHEN {IS_JUNK_TITLE} THEN 'junk_title'
               ELSE 'kept' END AS outcome
FROM (
    SELECT line_id, dump_date, file_name, line_text, f, len(f) AS fields, len(f) != 74 AS ragged,
           if(regexp_full_match(f[4], '{_TIMESTAMP_PATTERN}') AND f[4] >= '0001',
              try_cast(f[4] AS TIMESTAMP), NULL) AS event_timestamp,
           {_text_field_sql(2)} AS event_entity, {_text_field_sql(7)} AS event_user_text_historical,
           {_boolean_field_sql(20)} AS event_user_is_permanent, {_integer_field_sql(26)} AS page_id,
           {_text_field_sql(28)} AS page_title, {_integer_field_sql(31)} AS page_namespace,
           {_boolean_field_sql(34)} AS page_is_deleted, {_integer_field_sql(57)} AS revision_id,
           {_boolean_field_sql(59)} AS revision_minor_edit, {_integer_field_sql(62)} AS revision_text_bytes,
           {_integer_field_sql(63)} AS revision_text_bytes_diff, {_boolean_field_sql(72)} AS revision_is_identity_revert,
           {_text_field_sql(74)} AS revision_tags
    FROM (SELECT *, string_split(line_text, chr(9)) AS f FROM dump_lines))
"""
KEPT_LINES = f"SELECT * FROM ({PARSED_LINES}) WHERE outcome = 'kept'"
NEWEST_DUMP_REVISIONS = (
    f"{KEPT_LINES} AND dump_date = (SELECT max(dump_date) FROM dump_lines)"
)
COMBINED_REVISIONS = f"""
FROM (({ALL_REVISIONS}) UNION ALL BY NAME ({NEWEST_DUMP_REVISIONS})) WHERE page_title IS NOT NULL
"""

LOAD_HISTORY_DUMP = f"""
SELECT dump_date, event_timestamp, revision_id, page_id, page_title, page_is_deleted,
       event_user_text_historical, event_user_is_permanent, revision_minor_edit,
       revision_is_identity_revert, revision_text_bytes, revision_text_bytes_diff, revision_tags,
       ragged
FROM ({KEPT_LINES})
"""

_EVENT_COLUMNS = f"""
dump_date, event_entity, {_text_field_sql(3)} AS event_type, event_timestamp, {_text_field_sql(5)} AS event_comment,
event_user_text_historical, {_text_field_sql(13)} AS event_user_is_bot_by_historical
"""
EXTRACT_DUMP_EVENTS = f"""
WITH timed AS MATERIALIZED (FROM ({PARSED_LINES}) WHERE event_timestamp IS NOT NULL),
on_articles AS (FROM timed WHERE page_namespace = 0 AND NOT {IS_JUNK_TITLE})
SELECT {_EVENT_COLUMNS}, page_id, page_title, page_namespace, revision_id, revision_text_bytes_diff,
       revision_tags
FROM on_articles WHERE event_entity = 'revision'
UNION ALL BY NAME
SELECT {_EVENT_COLUMNS}, page_id, page_title, {_text_field_sql(27)} AS page_title_historical, page_is_deleted
FROM on_articles WHERE event_entity = 'page'
UNION ALL BY NAME
SELECT {_EVENT_COLUMNS}, {_text_field_sql(39)} AS user_id, {_text_field_sql(40)} AS user_text_historical,
       {_text_field_sql(44)} AS user_groups_historical, {_text_field_sql(42)} AS user_blocks_historical
FROM timed WHERE event_entity = 'user'
"""

DAMAGED_DUMP_LINES = f"""
SELECT dump_date, file_name, line_id, outcome, ragged, line_text
FROM ({PARSED_LINES}) WHERE ragged OR event_timestamp IS NULL
"""

AUDIT_DUMP_LINES = f"""
SELECT file_name, outcome, count(*) AS line_count, count(*) FILTER (fields < 74) AS short_lines,
       count(*) FILTER (fields > 74) AS long_lines, min(line_id) AS first_line_id
FROM ({PARSED_LINES}) GROUP BY ALL
"""

MERGE_DUMP_SNAPSHOTS = f"""
SELECT revision_id, dump_date, min(dump_date) OVER revision AS first_dump_date, event_timestamp,
       page_id, page_title, page_is_deleted, event_user_text_historical, revision_text_bytes
FROM ({KEPT_LINES}) WHERE NOT ragged AND revision_id IS NOT NULL
WINDOW revision AS (PARTITION BY revision_id)
QUALIFY row_number() OVER (revision ORDER BY dump_date DESC, line_id DESC) = 1
"""

RENAMED_PAGES_BETWEEN_DUMPS = f"""
WITH titles AS (
    SELECT dump_date, page_id, page_title, count(*) OVER page AS line_count
    FROM ({KEPT_LINES}) WHERE NOT ragged AND page_id IS NOT NULL AND page_title IS NOT NULL
    WINDOW page AS (PARTITION BY dump_date, page_id)
    QUALIFY row_number() OVER (page ORDER BY event_timestamp DESC, line_id DESC) = 1)
SELECT page_id, older.page_title AS old_title, newer.page_title AS new_title,
       newer.line_count AS restated_lines,
       (SELECT count(*) FROM ({LATEST_SHEET}) AS sheet WHERE sheet.page_title = older.page_title)
           AS labels_on_old_title
FROM titles AS older JOIN titles AS newer USING (page_id)
WHERE older.dump_date = (SELECT min(dump_date) FROM dump_lines)
  AND newer.dump_date = (SELECT max(dump_date) FROM dump_lines)
  AND older.page_title != newer.page_title
"""

EXTEND_PAGE_COUNTS = f"""
SELECT date_trunc('hour', event_timestamp) AS event_timestamp, page_title, count(*) AS rev_cnt,
       count(DISTINCT event_user_text_historical) AS user_cnt,
       CASE count(line_id) WHEN count(*) THEN 'inserted' WHEN 0 THEN 'unchanged' ELSE 'updated' END
           AS status
FROM ({COMBINED_REVISIONS}) GROUP BY 1, 2
"""

RELINK_STALE_LABELS = f"""
WITH pooled AS MATERIALIZED (
    SELECT date_trunc('hour', event_timestamp) AS hour_start, event_timestamp AS edited,
           revision_id, page_id AS id, page_title AS title
    FROM ({COMBINED_REVISIONS})),
checked AS (
    SELECT *,
           EXISTS (FROM pooled WHERE hour_start = event_timestamp AND title = page_title) AS found,
           (SELECT first(title ORDER BY edited, revision_id NULLS FIRST, title)
            FROM pooled WHERE hour_start = event_timestamp AND id = page_id) AS new_title
    FROM ({LATEST_SHEET}))
SELECT label_id, event_timestamp, page_id, page_title AS old_title,
       if(found OR new_title IS NULL, page_title, new_title) AS page_title,
       CASE WHEN found THEN 'matched' WHEN new_title IS NULL THEN 'lost' ELSE 'relinked' END
           AS status,
       label, second_class, label_comment
FROM checked
"""

WORKLIST_FROM_DUMP_FILES = worklist_sql(NEWEST_DUMP_REVISIONS, sheet_version=3)
