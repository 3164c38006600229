"""Factories for small test inputs. All pages, editors and events are synthetic."""

import json
from datetime import UTC, datetime, timedelta

from burstlens.session import create_literal_df
from burstlens.sources.feeds import FEEDS
from burstlens.sources.schemas import HISTORY, to_ddl
from burstlens.sources.tables import TABLE_SCHEMAS

DOMAIN = "en.wiki.example"
AUGUST = datetime(2025, 8, 1, tzinfo=UTC)
LIVE_DAY = datetime(2025, 10, 6, tzinfo=UTC)


def august(hours=0, minutes=0, seconds=0):
    return AUGUST + timedelta(hours=hours, minutes=minutes, seconds=seconds)


def live(hours=0, minutes=0, seconds=0):
    return LIVE_DAY + timedelta(hours=hours, minutes=minutes, seconds=seconds)


def make_df(spark, schema, rows):
    """Create a DataFrame from dicts or tuples; ``schema`` may be the name of an input table."""
    schema = TABLE_SCHEMAS[schema] if isinstance(schema, str) else schema
    values = (
        [row.get(name) for name in schema] if isinstance(row, dict) else row
        for row in rows
    )
    return create_literal_df(
        spark, schema, json.loads(json.dumps(list(values), default=_to_iso))
    )


def collect_tuples(df, *columns):
    """Collect a DataFrame as sorted tuples, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def edit(time, title="Page", editor="Ann", **more):
    return {
        "wiki_db": "en_example",
        "event_entity": "revision",
        "event_type": "create",
        "event_timestamp": time,
        "page_namespace": 0,
        "page_id": 1,
        "page_title": title,
        "event_user_text_historical": editor,
        **more,
    }


def make_burst(hour, title="Page", revisions=15, editors=2, **more):
    return [
        edit(august(hour, n % 60), title, f"E{n % editors}", **more)
        for n in range(revisions)
    ]


def dump_line(event, **raw_fields):
    """Serialize an event as a TSV dump line; ``raw_fields`` override individual fields verbatim."""

    def format_value(value):
        if isinstance(value, datetime):
            return f"{value:%Y-%m-%d %H:%M:%S}.0"
        return (
            ""
            if value is None
            else json.dumps(value) if isinstance(value, bool) else str(value)
        )

    return "\t".join(
        raw_fields.get(name, format_value(event.get(name))) for name in HISTORY
    )


def label(label_id, time, title="Page", verdict="EVENT", sheet=3, **more):
    return {
        "label_id": label_id,
        "sheet_version": sheet,
        "event_timestamp": time,
        "page_title": title,
        "label": verdict,
        **more,
    }


def make_revision_create(
    rev_id, time, title="Page", editor="Ann", late=timedelta(0), **more
):
    performer = {"performer_user_text": editor, "performer_user_groups": ["user"]}
    return _make_revision_event("c", rev_id, time, title, late) | performer | more


def make_tag_change(rev_id, time, tags, title="Page", late=timedelta(0), **more):
    return _make_revision_event("t", rev_id, time, title, late) | {"tags": tags} | more


def make_recent_change(rev_id, time, old, new, late=timedelta(0), **more):
    sizes = {"revision_new": rev_id, "length_old": old, "length_new": new}
    return (
        _make_event("s", rev_id, time + late)
        | {"namespace": 0, "type": "edit"}
        | sizes
        | more
    )


def make_hot_hour(first_rev_id, hour, title="Page", revisions=15, **more):
    return [
        make_revision_create(
            first_rev_id + n, live(hour, n), title, f"E{n % 2}", **more
        )
        for n in range(revisions)
    ]


def payload(feed_name, flat_event):
    """Serialize a flat event as its feed's nested JSON payload."""
    (feed,) = (feed for feed in FEEDS if feed.name == feed_name)
    struct_fields = [
        name for name, dtype in feed.event.items() if not isinstance(dtype, str)
    ]
    nested = {}
    for name, value in flat_event.items():
        if parent := next(
            (parent for parent in struct_fields if name.startswith(f"{parent}_")), None
        ):
            nested.setdefault(parent, {})[name.removeprefix(f"{parent}_")] = value
        else:
            nested[name] = value
    return json.dumps(nested, default=_to_iso)


def make_message(message_id, feed_name, event):
    text = payload(feed_name, event) if isinstance(event, dict) else event
    return {
        "message_id": message_id,
        "feed": feed_name,
        "received_at": live(23),
        "payload": text,
    }


def make_stump(
    tree_id, feature, threshold, left_prob, right_prob, name="random-forest", version=1
):
    """Build a decision stump (a single-split tree) with the given leaf event probabilities."""
    return {
        "tree_id": tree_id,
        "model_name": name,
        "model_version": version,
        "registered_at": AUGUST,
        "split_feature": [feature, None, None],
        "threshold": [threshold, None, None],
        "left_child": [1, -1, -1],
        "right_child": [2, -1, -1],
        "event_share": [(left_prob + right_prob) / 2, left_prob, right_prob],
    }


def make_leaf(tree_id, event_prob, **model_kwargs):
    nodes = {
        "split_feature": [None],
        "threshold": [None],
        "left_child": [-1],
        "right_child": [-1],
    }
    return (
        make_stump(tree_id, None, None, 0, 0, **model_kwargs)
        | nodes
        | {"event_share": [event_prob]}
    )


class FileStreamSource:
    """Streaming source backed by a Parquet directory to which tests append batches of rows."""

    def __init__(self, spark, table, folder):
        self.spark = spark
        self.table = table
        self.folder = f"{folder}/inbox-{table}"

    def deliver(self, rows):
        make_df(self.spark, self.table, rows).write.parquet(self.folder, mode="append")
        return self.stream()

    def stream(self):
        return self.spark.readStream.schema(to_ddl(TABLE_SCHEMAS[self.table])).parquet(
            self.folder
        )


def _make_event(id_prefix, rev_id, emitted_at):
    event_id = f"{id_prefix}{rev_id}@{emitted_at:%d%H%M%S}"
    return {"meta_id": event_id, "meta_dt": emitted_at, "meta_domain": DOMAIN}


def _make_revision_event(id_prefix, rev_id, time, title, late):
    page = {
        "database": "en_example",
        "page_id": 1,
        "page_namespace": 0,
        "page_title": title,
    }
    return (
        _make_event(id_prefix, rev_id, time + late)
        | page
        | {"rev_id": rev_id, "rev_timestamp": time}
    )


def _to_iso(moment):
    return moment.isoformat()
