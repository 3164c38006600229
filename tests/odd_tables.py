"""Generate a small dataset covering the edge cases that the input tables allow.

All data, including the malformed lines and messages, is synthetic.
"""

import random
from datetime import timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from burstlens.sources.tables import TABLE_SCHEMAS
from tests import rows
from tests.rows import august, live

# The last two titles sort differently by code point than by UTF-16 code unit.
TITLES = [
    "",
    "NaN",
    '"Q"_(a,b)\\',
    " Padded ",
    "case",
    "Case",
    "A/Sandbox",
    "Cup_2025",
    "Ｚ",
    "😀",
]
EXCLUDED_TITLES = ["Sandbox", "User/sandbox/x", "Undefined/junk", "Wiki", None]
EDITORS = ["Ann", "ann", "Bo", "", None, "Ｚ", "😀"]
TAGS = [
    "mobile edit",
    "new mobile edit",
    "mobile web edit",
    "mw-undo",
    "mw-reverted",
    'é"\\\n',
]
LABEL_VALUES = (
    ["EVENT"] * 6
    + ["NONE", "VANDALISM", "EDIT_WAR"] * 2
    + ["event", "EVENT ", "", None]
)
COMMENTS = [None, "", " a ", "NA", 'say "hi", \\', "one\r\ntwo\nthree\r", "#x", '\0"']
EVENT_DELAYS = [timedelta(seconds=1)] * 20 + [
    timedelta(0),
    timedelta(minutes=30),
    timedelta(hours=3),
    timedelta(hours=16),
    timedelta(hours=16, microseconds=1),
    timedelta(minutes=-5),
]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def generate_tables(seed=7):
    rng = random.Random(seed)
    history = _generate_history(rng)
    events_by_feed = _generate_events(rng)
    landing_tables = {
        name: [e for e in events if e["meta_dt"] < live(23)]
        for name, events in events_by_feed.items()
    }
    thumbnails = [
        None,
        {"mimetype": "image/png", "width": 60, "height": None, "url": "//x"},
    ]
    return {
        "edit_history": history,
        "dump_lines": _generate_dump_lines(rng, history),
        "burst_labels": _generate_labels(rng, history),
        **landing_tables,
        "feed_messages": _generate_messages(rng, events_by_feed),
        "page_summaries": [
            {
                "page_title": title,
                "title": title.upper(),
                "thumbnail": thumbnails[n % 2],
            }
            for n, title in enumerate(TITLES[:-2])
        ],
        "model_trees": [
            rows.make_stump(1, "rev_cnt_cur", 16.0, 0.1, 0.9, version=2),
            rows.make_stump(5, "rev_cnt_cur", 18.0, 0.2, 0.7, version=10),
            rows.make_stump(4, "cur_yr_in_title", 0.0, 0.3, 1.0, version=10),
            rows.make_leaf(3, 0.5, version=10),
            rows.make_leaf(2, 0.0, name="nothing", version=11),
        ],
    }


def write(tables, output_dir: Path) -> str:
    """Write each table as a directory of two Parquet files; omitted tables are written empty."""
    for name, columns in TABLE_SCHEMAS.items():
        schema = pa.schema(
            [(column, _arrow_type(dtype)) for column, dtype in columns.items()]
        )
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(2):
            table = pa.Table.from_pylist(tables.get(name, [])[part::2], schema)
            pq.write_table(table, output_dir / f"{name}.parquet" / f"{part}.parquet")
    return str(output_dir)


def _generate_history(rng):
    def make_revision(time, title):
        nullable_bools = [True, False, None]
        return rows.edit(
            time,
            title,
            rng.choice(EDITORS),
            page_id=rng.choice([len(title or "")] * 12 + [99, None]),
            revision_id=rng.choice([None, rng.randrange(400), rng.randrange(10**9)]),
            page_is_deleted=rng.choice(nullable_bools),
            event_user_is_permanent=rng.choice(nullable_bools),
            event_user_is_bot_by_historical=rng.choice([None, None, "", "name"]),
            revision_minor_edit=rng.choice(nullable_bools),
            revision_is_identity_revert=rng.choice(nullable_bools),
            revision_text_bytes=rng.choice([None, 3_000_000_000, rng.randrange(9999)]),
            revision_text_bytes_diff=rng.choice([None, rng.randrange(-9, 9)]),
            revision_tags=rng.choice(
                [None, "", " a,,b,", "mobile,edit", ",".join(TAGS[1:3])]
            ),
        )

    history = []
    for title in TITLES + EXCLUDED_TITLES:
        for hour in [4, 5, 743, *rng.sample(range(300, 310), 3)]:
            times = (
                august(hour, rng.randrange(60)) for _ in range(rng.choice([1, 17, 25]))
            )
            history += [make_revision(time, title) for time in times]
    for time in (
        august(seconds=-1e-6),
        august(),
        august(744, seconds=-0.5),
        august(744),
    ):
        history.append(make_revision(time, "NaN"))
    for hour in range(12):
        history += rows.make_burst(hour, "Steady", page_id=50)
    for overrides in (
        {"page_namespace": None},
        {"page_namespace": 1},
        {"event_entity": "page"},
    ):
        history += rows.make_burst(20, "Elsewhere", **overrides)
    history += rng.sample(history, 60)
    rng.shuffle(history)
    return history


def _generate_labels(rng, history):
    labels = []
    for label_id in range(420):
        event = rng.choice(history)
        hour = event["event_timestamp"].replace(minute=0, second=0, microsecond=0)
        time = rng.choice([hour] * 9 + [None, event["event_timestamp"], august(100)])
        extra_fields = {
            "second_class": rng.choice(LABEL_VALUES),
            "label_comment": rng.choice(COMMENTS),
        }
        label_value = rng.choice(LABEL_VALUES)
        sheet_version = rng.choice([1, 2, 3, 3, 4])
        labels.append(
            rows.label(
                label_id,
                time,
                event["page_title"],
                label_value,
                sheet_version,
                **extra_fields,
            )
        )
    return labels


def _generate_dump_lines(rng, history):
    field_overrides = [
        *(
            {"event_timestamp": text}
            for text in ("2025-02-30 00:00:00", "2025-08-01", "soon")
        ),
        {"event_timestamp": "2025-08-01 24:00:00"},
        {"event_timestamp": "2025-08-13 12:00:00.123456"},
        {"event_timestamp": "1969-12-31 23:59:59"},
        *({"page_id": text} for text in ("+5", " 5", "5.0", "-5", "9" * 20)),
        *({"page_namespace": text} for text in ("00", "zero")),
        {"page_is_deleted": "TRUE", "revision_minor_edit": "1"},
        {"event_comment": 'a "carriage\rreturn', "revision_tags": "last\r"},
    ]
    events = [event for event in history if event["event_timestamp"] > august(200)]
    lines = []
    for dump_date in ("2025-10", "2025-08", "2025-09"):
        source = {"dump_date": dump_date, "file_name": f"{dump_date}.tsv"}
        for event in rng.sample(events, len(events) * 9 // 10):
            if dump_date == "2025-10" and event["page_title"] == "NaN":
                event = {**event, "page_title": "nan"}
            text = rows.dump_line(event, **rng.choice([{}] * 150 + field_overrides))
            text = rng.choice([text] * 80 + ["", f"{text}\t", f"\t{text}", text[:-40]])
            lines.append({**source, "line_text": text})
    return [{"line_id": line_id, **line} for line_id, line in enumerate(lines)]


def _generate_events(rng):
    events_by_feed = {"revisioncreate": [], "recenttags": [], "recentchange": []}
    edits = [(live(6, 30), "NaN"), (live(22, 30), "NaN"), (live(6, 30, -1), "case")]
    for title in [*TITLES, "Sandbox"]:
        for hour in [2, *rng.sample(range(9, 26), 3)]:
            edit_count = rng.choice([2, 20, 26])
            edits += [(live(hour, rng.randrange(60)), title) for _ in range(edit_count)]
    event_ids = count(1000, -1)

    def next_metadata():
        return {"meta_id": f"e{next(event_ids)}", "late": rng.choice(EVENT_DELAYS)}

    for rev_id, (time, title) in enumerate(edits):
        for copy_index in range(rng.choice([0, 2, 2, *[1] * 12])):
            time_and_title = (
                rng.choice(edits)
                if copy_index and rng.random() < 0.5
                else (time, title)
            )
            fields = {
                "page_id": rng.randrange(3),
                "performer_user_groups": rng.choice(
                    [None, [], [None], ["temp"], ["template"]]
                ),
                "rev_minor_edit": rng.choice([True, False, None]),
                "rev_len": rng.choice([None, 10, 500]),
            }
            event = rows.make_revision_create(
                rev_id,
                *time_and_title,
                rng.choice(EDITORS),
                **next_metadata(),
                **fields,
            )
            events_by_feed["revisioncreate"].append(event)
        for _ in range(rng.randrange(3)):
            tags, prior_tags = (
                rng.choice([None, [], rng.sample([*TAGS, None], 2)]) for _ in "ab"
            )
            event = rows.make_tag_change(
                rev_id,
                time,
                tags,
                title,
                **next_metadata(),
                prior_state_tags=prior_tags,
            )
            events_by_feed["recenttags"].append(event)
        for _ in range(rng.randrange(3)):
            new_rev_id = rng.choice([rev_id] * 9 + [None])
            old_len = rng.choice([None, 5, 50])
            events_by_feed["recentchange"].append(
                rows.make_recent_change(
                    new_rev_id, time, old_len, 20, **next_metadata()
                )
            )
    return {
        name: events + rng.sample(events, 30) for name, events in events_by_feed.items()
    }


def _generate_messages(rng, events_by_feed):
    field_overrides = [
        {"meta_domain": "de.wiki.example"},
        {"meta_domain": None},
        {"meta_id": None},
        {"meta_dt": "yesterday"},
        {"meta_dt": "2025-10-07T03:30:00.5+02:00"},
        {"page_namespace": 2, "namespace": None},
        {"page_title": None, "type": "log"},
        {"bot": True, "performer_user_is_bot": True},
        {"Page_Title": "other field", "rev_slots": {"main": [1]}},
    ]
    messages = []
    for feed, feed_events in events_by_feed.items():
        for event in (event for event in feed_events if event["meta_dt"] >= live(22)):
            for _ in range(rng.choice([1, 1, 1, 2])):
                text = rows.payload(
                    feed, event | rng.choice([{}] * 50 + field_overrides)
                )
                malformed_payloads = [
                    None,
                    "",
                    "null",
                    "{}",
                    text[:-1],
                    f"{text} x",
                    f"[{text}]",
                    text * 2,
                ]
                messages.append((feed, rng.choice([text] * 90 + malformed_payloads)))
    rng.shuffle(messages)
    return [
        rows.make_message(message_id, *message)
        for message_id, message in enumerate(messages)
    ]


def _arrow_type(dtype):
    outer, _, inner = dtype.removesuffix(">").partition("<")
    if outer == "array":
        return pa.list_(_arrow_type(inner))
    if outer == "struct":
        fields = (field.split(": ") for field in inner.split(", "))
        return pa.struct(
            [(name, _arrow_type(field_type)) for name, field_type in fields]
        )
    return _ARROW_TYPES[dtype]
