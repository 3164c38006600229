"""DuckDB SQL for the feed queries."""

from burstlens.sources.feeds import FEEDS

_COLUMNS = {feed.name: feed.columns for feed in FEEDS}
_STRUCT_FIELDS = ("meta", "performer", "prior_state", "length", "revision")
_DUCKDB_TYPES = {"string": "VARCHAR", "array<string>": "VARCHAR[]"}
_ISO_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)"
)

MESSAGE_OUTCOMES = """
SELECT *, CASE
    WHEN event IS NULL THEN 'invalid'
    WHEN (event ->> '$.meta.domain') IS DISTINCT FROM 'en.wiki.example' THEN 'other_domain'
    WHEN if(feed = 'recentchange', event ->> '$.namespace', event ->> '$.page_namespace')
         IS DISTINCT FROM '0' THEN 'other_namespace'
    WHEN feed = 'recentchange' AND (event ->> '$.bot') = 'true' THEN 'bot'
    WHEN feed = 'revisioncreate' AND (event ->> '$.performer.user_is_bot') = 'true' THEN 'bot'
    WHEN feed = 'recentchange' AND coalesce(event ->> '$.type', '') NOT IN ('edit', 'new')
         THEN 'other_type'
    ELSE 'kept' END AS outcome
FROM (SELECT message_id, feed, if(json_type(parsed) = 'OBJECT', parsed, NULL) AS event
      FROM (SELECT *, if(json_valid(payload), payload, 'null') AS parsed FROM feed_messages))
"""


def landed(feed: str) -> str:
    """Build SQL that reads a landing table with its timestamps converted to naive UTC."""
    timestamp_columns = (
        name for name, dtype in _COLUMNS[feed].items() if dtype == "timestamp"
    )
    utc_columns = ", ".join(
        f"{name} AT TIME ZONE 'UTC' AS {name}" for name in timestamp_columns
    )
    return f"SELECT * REPLACE ({utc_columns}) FROM {feed}"


def ingested_events_sql(feed: str) -> str:
    fields = ", ".join(
        f'{_json_field_sql(name, dtype)} AS "{name}"'
        for name, dtype in _COLUMNS[feed].items()
    )
    return f"""
    SELECT message_id, {fields} FROM ({MESSAGE_OUTCOMES}) WHERE feed = '{feed}' AND outcome = 'kept'
    """


def merged(feed: str) -> str:
    """Build SQL that unions a landing table with pending messages, deduplicated by event ID."""
    required_columns = ["meta_id", "meta_dt"]
    if feed != "recentchange":
        required_columns += ["rev_id", "rev_timestamp", "page_title"]
    return f"""
    SELECT * FROM (
        ({landed(feed)}) UNION ALL BY NAME
        (FROM ({ingested_events_sql(feed)}) WHERE {" AND ".join(f"{name} IS NOT NULL" for name in required_columns)}))
    QUALIFY row_number() OVER (PARTITION BY meta_id ORDER BY message_id NULLS FIRST) = 1
    """


def tag_set_sql(array_column: str) -> str:
    """Build an aggregate of the sorted, distinct, non-null elements of an array column."""
    return f"coalesce(list_sort(list_distinct(flatten(list({array_column})))), [])"


def has_tag_sql(
    tags: str, pattern: str = "mw-undo|mw-rollback|mw-manual-revert"
) -> str:
    return f"len([tag FOR tag IN {tags} IF regexp_matches(tag, '{pattern}')]) > 0"


def _json_field_sql(name: str, dtype: str) -> str:
    parent = next(
        (parent for parent in _STRUCT_FIELDS if name.startswith(f"{parent}_")), None
    )
    path = f"{parent}.{name.removeprefix(f'{parent}_')}" if parent else name
    text = f"json_extract_string(event, '$.{path}')"
    if dtype == "string":
        return text
    if dtype == "timestamp":
        iso_text = (
            f"if(regexp_full_match({text}, '{_ISO_TIMESTAMP_PATTERN}'), {text}, NULL)"
        )
        return f"try_cast({iso_text} AS TIMESTAMPTZ) AT TIME ZONE 'UTC'"
    return f"try_cast(json_extract(event, '$.{path}') AS {_DUCKDB_TYPES.get(dtype, dtype)})"


def _json_array_sql(array_column: str) -> str:
    elements = f"[coalesce(to_json(item)::VARCHAR, 'null') FOR item IN {array_column}]"
    joined = f"coalesce(array_to_string({elements}, ', '), '')"
    return f"if({array_column} IS NULL, NULL, '[' || {joined} || ']')"


_REVISION_ID_COLUMNS = {
    "recentchange": "revision_new",
    "revisioncreate": "rev_id",
    "recenttags": "rev_id",
}
_EVENT_TIME_COLUMNS = dict.fromkeys(_REVISION_ID_COLUMNS, "rev_timestamp") | {
    "recentchange": "meta_dt"
}

INGEST_RECENTCHANGE = ingested_events_sql("recentchange")
INGEST_REVISIONCREATE = ingested_events_sql("revisioncreate")
INGEST_RECENTTAGS = ingested_events_sql("recenttags")


def _custom_listener_sql(name: str, feed: str, condition: str) -> str:
    page_columns = (
        ("namespace", "title")
        if feed == "recentchange"
        else ("page_namespace", "page_title")
    )
    columns = (
        "meta_id",
        "meta_dt",
        "meta_domain",
        *page_columns,
        _REVISION_ID_COLUMNS[feed],
        "comment",
    )
    fields = ", ".join(
        f'{_json_field_sql(column, _COLUMNS[feed][column])} AS "{column}"'
        for column in columns
    )
    return f"""
    SELECT '{name}' AS listener, message_id, {fields}
    FROM ({MESSAGE_OUTCOMES}) WHERE feed = '{feed}' AND ({condition})
    """


_IS_LOG_OR_BOT = f"{_json_field_sql('type', 'string')} = 'log' OR {_json_field_sql('bot', 'boolean')}"
_CUSTOM_FILTERS = (
    (
        "sister_wiki",
        "revisioncreate",
        f"{_json_field_sql('meta_domain', 'string')} = 'de.wiki.example'",
    ),
    (
        "non_articles",
        "revisioncreate",
        f"{_json_field_sql('page_namespace', 'int')} > 0",
    ),
    ("logs_and_bots", "recentchange", _IS_LOG_OR_BOT),
    ("bot_tagging", "recenttags", _json_field_sql("performer_user_is_bot", "boolean")),
)
INGEST_WITH_OWN_FILTERS = " UNION ALL ".join(
    _custom_listener_sql(*spec) for spec in _CUSTOM_FILTERS
)

RESUME_FEED_INGEST = " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, meta_id, meta_dt, {rev_id_column} AS rev_id,
               message_id IS NOT NULL AS is_new
        FROM ({merged(feed)})""" for feed, rev_id_column in _REVISION_ID_COLUMNS.items()
)

_INGESTED_EVENTS = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, meta_id, meta_dt FROM ({ingested_events_sql(feed)})"
    for feed in _COLUMNS
)
FRESH_START_REPLAY = f"""
SELECT feed, date_trunc('hour', meta_dt) AS hour_start, count(*) AS landed_rows,
       count(DISTINCT meta_id) AS distinct_events, min(meta_dt) AS first_dt, max(meta_dt) AS last_dt
FROM ({_INGESTED_EVENTS}) WHERE meta_dt >= TIMESTAMP '2025-10-07' GROUP BY ALL
"""

PURGE_LANDING_TABLES = " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, meta_id, {time_column} AS event_time FROM ({landed(feed)})
        WHERE {time_column} >= TIMESTAMP '2025-10-06 06:30:00'"""
    for feed, time_column in _EVENT_TIME_COLUMNS.items()
)

AUDIT_FEED_MESSAGES = f"""
SELECT feed, outcome, count(*) AS messages,
       count(DISTINCT event ->> '$.meta.id') AS distinct_events, min(message_id) AS first_message_id
FROM ({MESSAGE_OUTCOMES}) GROUP BY ALL
"""

_FIRST_SEEN = {
    feed: f"""SELECT {rev_id_column} AS id, min({_EVENT_TIME_COLUMNS[feed]}) AS seen FROM ({landed(feed)})
              WHERE {rev_id_column} IS NOT NULL GROUP BY {rev_id_column}"""
    for feed, rev_id_column in _REVISION_ID_COLUMNS.items()
}
FEED_JOIN_COVERAGE = f"""
SELECT date_trunc('hour', coalesce(made.seen, tagged.seen, changed.seen)) AS hour_start,
       count(made.seen) AS created,
       count(changed.seen) FILTER (made.seen IS NOT NULL) AS with_change,
       count(tagged.seen) FILTER (made.seen IS NOT NULL) AS with_tags,
       count(changed.seen) FILTER (made.seen IS NULL) AS orphan_changes,
       count(tagged.seen) FILTER (made.seen IS NULL) AS orphan_tags
FROM ({_FIRST_SEEN["revisioncreate"]}) AS made
FULL JOIN ({_FIRST_SEEN["recenttags"]}) AS tagged USING (id)
FULL JOIN ({_FIRST_SEEN["recentchange"]}) AS changed USING (id)
GROUP BY ALL
"""

REVISION_TAG_SETS = f"""
SELECT *, {has_tag_sql("tags")} AS is_revert, {has_tag_sql("tags", "mobile edit")} AS is_mobile,
       {has_tag_sql("tags", "mobile web edit")} AS is_mobile_web,
       {has_tag_sql("list_concat(tags, prior_tags)", "mobile edit")} AS ever_mobile
FROM (SELECT rev_id, count(DISTINCT meta_id) AS tag_events, {tag_set_sql("tags")} AS tags,
             {tag_set_sql("prior_state_tags")} AS prior_tags
      FROM recenttags GROUP BY rev_id)
"""

EXPORT_LANDING_TEXT = f"""
SELECT meta_id, rev_id, page_title, strftime(rev_timestamp, '%Y-%m-%dT%H:%M:%SZ') AS rev_timestamp,
       strftime(meta_dt, '%Y-%m-%dT%H:%M:%S.%gZ') AS meta_dt,
       rev_minor_edit::INTEGER AS rev_minor_edit, {_json_array_sql("tags")} AS tags,
       {_json_array_sql("prior_state_tags")} AS prior_state_tags
FROM ({landed("recenttags")})
"""
