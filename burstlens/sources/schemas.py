"""Input schemas, as mappings from column name to SQL type. Schemas are never inferred."""

from __future__ import annotations

from collections.abc import Mapping

type Columns = Mapping[str, str]
type NestedColumns = Mapping[str, str | Columns]

# The 74 fields of a line of the public MediaWiki history dumps, in file order.
_HISTORY_FIELDS = """
    wiki_db event_entity event_type event_timestamp event_comment
    event_user_id event_user_text_historical event_user_text
    event_user_blocks_historical event_user_blocks event_user_groups_historical event_user_groups
    event_user_is_bot_by_historical event_user_is_bot_by
    event_user_is_created_by_self event_user_is_created_by_system event_user_is_created_by_peer
    event_user_is_anonymous event_user_is_temporary event_user_is_permanent
    event_user_registration_timestamp event_user_creation_timestamp event_user_first_edit_timestamp
    event_user_revision_count event_user_seconds_since_previous_revision
    page_id page_title_historical page_title
    page_namespace_historical page_namespace_is_content_historical
    page_namespace page_namespace_is_content page_is_redirect page_is_deleted
    page_creation_timestamp page_first_edit_timestamp
    page_revision_count page_seconds_since_previous_revision
    user_id user_text_historical user_text
    user_blocks_historical user_blocks user_groups_historical user_groups
    user_is_bot_by_historical user_is_bot_by
    user_is_created_by_self user_is_created_by_system user_is_created_by_peer
    user_is_anonymous user_is_temporary user_is_permanent
    user_registration_timestamp user_creation_timestamp user_first_edit_timestamp
    revision_id revision_parent_id revision_minor_edit
    revision_deleted_parts revision_deleted_parts_are_suppressed
    revision_text_bytes revision_text_bytes_diff revision_text_sha1
    revision_content_model revision_content_format
    revision_is_deleted_by_page_deletion revision_deleted_by_page_deletion_timestamp
    revision_is_identity_reverted revision_first_identity_reverting_revision_id
    revision_seconds_to_identity_revert revision_is_identity_revert
    revision_is_from_before_page_creation revision_tags
""".split()

# Only fields used in computations are typed; the rest are read as strings.
HISTORY: Columns = dict.fromkeys(_HISTORY_FIELDS, "string") | {
    "event_timestamp": "timestamp",
    "event_user_is_permanent": "boolean",
    "page_id": "bigint",
    "page_namespace": "bigint",
    "page_is_deleted": "boolean",
    "revision_id": "bigint",
    "revision_minor_edit": "boolean",
    "revision_text_bytes": "bigint",
    "revision_text_bytes_diff": "bigint",
    "revision_is_identity_revert": "boolean",
}

# JSON fields extracted from the three event feeds. Nested mappings describe nested objects.
_EVENT_META: Columns = {
    "uri": "string",
    "request_id": "string",
    "id": "string",
    "domain": "string",
    "stream": "string",
    "dt": "timestamp",
    "topic": "string",
    "partition": "int",
    "offset": "bigint",
}

_REVISION_EVENT: Columns = {
    "schema": "string",
    "database": "string",
    "page_id": "bigint",
    "page_title": "string",
    "page_namespace": "int",
    "rev_id": "bigint",
    "rev_timestamp": "timestamp",
    "rev_sha1": "string",
    "rev_minor_edit": "boolean",
    "rev_len": "bigint",
    "rev_content_model": "string",
    "rev_content_format": "string",
    "page_is_redirect": "boolean",
    "comment": "string",
    "parsedcomment": "string",
    "rev_parent_id": "bigint",
}

REVISION_CREATE_EVENT: NestedColumns = {
    **_REVISION_EVENT,
    "dt": "timestamp",
    "rev_content_changed": "boolean",
    "meta": _EVENT_META,
    "performer": {
        "user_text": "string",
        "user_groups": "array<string>",
        "user_is_bot": "boolean",
        "user_id": "bigint",
        "user_registration_dt": "timestamp",
        "user_edit_count": "bigint",
    },
}

TAG_CHANGE_EVENT: NestedColumns = {
    **_REVISION_EVENT,
    "tags": "array<string>",
    "meta": _EVENT_META,
    "prior_state": {"tags": "array<string>"},
}

RECENT_CHANGE_EVENT: NestedColumns = {
    "schema": "string",
    "id": "bigint",
    "type": "string",
    "namespace": "int",
    "title": "string",
    "title_url": "string",
    "comment": "string",
    "timestamp": "bigint",
    "user": "string",
    "bot": "boolean",
    "notify_url": "string",
    "minor": "boolean",
    "server_url": "string",
    "server_name": "string",
    "server_script_path": "string",
    "wiki": "string",
    "parsedcomment": "string",
    "meta": _EVENT_META,
    "length": {"old": "bigint", "new": "bigint"},
    "revision": {"old": "bigint", "new": "bigint"},
}

DUMP_LINES: Columns = {
    "line_id": "bigint",
    "dump_date": "string",
    "file_name": "string",
    "line_text": "string",
}

LABELS: Columns = {
    "label_id": "bigint",
    "sheet_version": "int",
    "event_timestamp": "timestamp",
    "page_title": "string",
    "page_id": "bigint",
    "label": "string",
    "second_class": "string",
    "label_comment": "string",
}

FEED_MESSAGES: Columns = {
    "message_id": "bigint",
    "feed": "string",
    "received_at": "timestamp",
    "payload": "string",
}

PAGE_SUMMARIES: Columns = {
    "page_title": "string",
    "title": "string",
    "description": "string",
    "thumbnail": "struct<mimetype: string, width: int, height: int, url: string>",
}

TREE_NODES: Columns = {
    "split_feature": "array<string>",
    "threshold": "array<double>",
    "left_child": "array<int>",
    "right_child": "array<int>",
    "event_share": "array<double>",
}

MODEL_TREES: Columns = {
    "tree_id": "bigint",
    "model_name": "string",
    "model_version": "int",
    "registered_at": "timestamp",
    **TREE_NODES,
}


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(
        f"`{name.replace('`', '``')}` {data_type}"
        for name, data_type in columns.items()
    )
