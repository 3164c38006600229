"""Schemas, message filtering rules and JSON decoding for the three live feeds."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burstlens.config import ARTICLE_NAMESPACE, DOMAIN
from burstlens.functions.time import parse_iso_time
from burstlens.sources import schemas
from burstlens.sources.schemas import Columns, NestedColumns

KEPT = "kept"
INVALID = "invalid"

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', 'flaw')"
)


@dataclass(frozen=True, eq=False)
class Feed:
    """An event feed and its landing table.

    ``skip_rules`` maps skip reasons to SQL predicates on the flattened columns. They apply after
    the wiki and namespace filters, and the first match wins. Retention is based on ``time_column``.
    An event missing any of ``key_columns`` cannot be merged into the table.
    """

    name: str
    event: NestedColumns
    skip_rules: Mapping[str, str]
    namespace_column: str
    time_column: str
    revision_column: str
    key_columns: tuple[str, ...]

    @property
    def columns(self) -> Columns:
        """The flattened schema, with nested fields named ``<parent>_<child>``."""
        return {"_".join(path): dtype for path, dtype in _iter_leaf_fields(self.event)}


RECENT_CHANGE = Feed(
    name="recentchange",
    event=schemas.RECENT_CHANGE_EVENT,
    skip_rules={"bot": "bot", "other_type": "(type IN ('edit', 'new')) IS NOT TRUE"},
    namespace_column="namespace",
    time_column="meta_dt",
    revision_column="revision_new",
    key_columns=("meta_id", "meta_dt"),
)

REVISION_CREATE = Feed(
    name="revisioncreate",
    event=schemas.REVISION_CREATE_EVENT,
    skip_rules={"bot": "performer_user_is_bot"},
    namespace_column="page_namespace",
    time_column="rev_timestamp",
    revision_column="rev_id",
    key_columns=("meta_id", "meta_dt", "rev_id", "rev_timestamp", "page_title"),
)

RECENT_TAGS = Feed(
    name="recenttags",
    event=schemas.TAG_CHANGE_EVENT,
    skip_rules={},
    namespace_column="page_namespace",
    time_column="rev_timestamp",
    revision_column="rev_id",
    key_columns=REVISION_CREATE.key_columns,
)

FEEDS = (RECENT_CHANGE, REVISION_CREATE, RECENT_TAGS)

type FeedRows = Mapping[Feed, DataFrame]


def stream_payload_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream raw messages from text files, with one payload per line and one subdirectory per feed.

    Lines have no natural key, so ``message_id`` is a deterministic hash of file name and payload.
    """
    lines_df = spark.readStream.text(
        f"{input_dir}/{{{','.join(feed.name for feed in FEEDS)}}}/*"
    )
    return lines_df.selectExpr(
        "xxhash64(_metadata.file_name, value) AS message_id",
        "split_part(_metadata.file_path, '/', -2) AS feed",
        "_metadata.file_modification_time AS received_at",
        "value AS payload",
    )


def decode(
    messages_df: DataFrame,
    feed: Feed,
    domain: str = DOMAIN,
    namespace: int = ARTICLE_NAMESPACE,
    carry: Sequence[str] = ("message_id",),
) -> DataFrame:
    """Parse a feed's raw messages into flattened columns, with an ``outcome`` for each message.

    The outcome is ``invalid`` unless the payload is exactly one JSON object, ``other_domain`` for
    another wiki, ``other_namespace``, a reason from the feed's skip rules, or ``kept``. Unknown
    fields are dropped; missing fields and type mismatches become null.
    """
    # The one-element explode stops predicate pushdown from repeating the parse for each condition.
    events_df = messages_df.filter(F.col("feed") == feed.name).selectExpr(
        *carry, f"explode(array({_parse_object('payload', feed.event)})) AS event"
    )
    fields = {
        "_".join(path): _read_field(path, dtype)
        for path, dtype in _iter_leaf_fields(feed.event)
    }
    outcome = (
        F.when(F.expr("event IS NULL"), INVALID)
        .when(~F.col("meta_domain").eqNullSafe(domain), "other_domain")
        .when(~F.col(feed.namespace_column).eqNullSafe(namespace), "other_namespace")
    )
    for reason, condition in feed.skip_rules.items():
        outcome = outcome.when(F.expr(condition), reason)
    return (
        events_df.withColumns(fields)
        .withColumn("outcome", outcome.otherwise(KEPT))
        .drop("event")
    )


def extract_valid_events(
    messages_df: DataFrame, domain: str = DOMAIN, namespace: int = ARTICLE_NAMESPACE
) -> FeedRows:
    """Return each feed's valid events, flattened. Supports streams, for jobs that skip landing."""
    return {
        feed: decode(messages_df, feed, domain, namespace)
        .filter(f"outcome = '{KEPT}'")
        .drop("outcome")
        for feed in FEEDS
    }


def message_field(path: str, dtype: str) -> Column:
    """Any field of a message's ``payload``, landed or not, such as ``performer.user_is_bot``."""
    path_parts = tuple(path.split("."))
    schema = reduce(lambda child, name: {name: child}, reversed(path_parts), dtype)
    return _read_field(path_parts, dtype, f"from_json(payload, '{_wire_type(schema)}')")


def _parse_object(payload: str, schema: NestedColumns) -> str:
    """Build SQL that parses the payload to a struct, or null unless it is one complete JSON object.

    Spark's parser stops after the first value and returns partial results for malformed JSON. In
    an envelope, trailing text and truncated objects become syntax errors. Only corrupt records are
    reparsed, without the event fields, to distinguish syntax errors from type mismatches.

    Trailing text could itself close the envelope's array. No trailing text is valid in both a
    one-element array and an object, so the payload must also parse as an object member's value.
    """
    array_envelope = f"""'{{"events":[' || {payload} || '],"closed":true}}'"""
    envelope_schema = "closed boolean, flaw string"
    parsed = f"from_json({array_envelope}, 'events array<{_wire_type(schema)}>, {envelope_schema}', {_STRICT_JSON_OPTIONS})"
    is_well_formed = f"from_json({array_envelope}, '{envelope_schema}', {_STRICT_JSON_OPTIONS}).flaw IS NULL"
    object_envelope = f"""'{{"event":' || {payload} || ',"closed":true}}'"""
    is_single_value = f"size(it.events) = 1 AND from_json({object_envelope}, 'closed boolean', {_STRICT_JSON_OPTIONS}).closed"
    is_valid = (
        f"it.closed AND {is_single_value} AND (it.flaw IS NULL OR {is_well_formed})"
    )
    return f"transform(array({parsed}), it -> if({is_valid}, it.events[0], NULL))[0]"


def _wire_type(dtype: str | NestedColumns) -> str:
    if isinstance(dtype, str):
        return "string" if dtype == "timestamp" else dtype
    return f"struct<{', '.join(f'`{name}`: {_wire_type(child)}' for name, child in dtype.items())}>"


def _read_field(
    path: tuple[str, ...], dtype: str, struct_expr: str = "event"
) -> Column:
    field_expr = struct_expr + "".join(f".`{name}`" for name in path)
    return parse_iso_time(field_expr) if dtype == "timestamp" else F.expr(field_expr)


def _iter_leaf_fields(fields: NestedColumns) -> Iterator[tuple[tuple[str, ...], str]]:
    for name, dtype in fields.items():
        if isinstance(dtype, str):
            yield (name,), dtype
        else:
            yield from (
                ((name, *path), leaf_type)
                for path, leaf_type in _iter_leaf_fields(dtype)
            )
