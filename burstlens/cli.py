"""Command-line interface with one subcommand per job, taking input and output paths."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstlens.config import Period
from burstlens.jobs import live, serving, training
from burstlens.jobs.dumps import ENTITIES, CountStore, DumpStore, Extract, RevisionTable
from burstlens.jobs.features import extend_feature_table, write_feature_table
from burstlens.jobs.labeling import LabelTable, repair_sheet, write_worklist
from burstlens.jobs.rebuild import rebuild as rebuild_models
from burstlens.models.runlog import compare_runs, read_log
from burstlens.models.store import Registry
from burstlens.models.trees import RandomForest
from burstlens.operators.panels import Panel
from burstlens.operators.revisions import REVISION_COLUMNS, filter_article_events
from burstlens.operators.upserts import read_current_rows
from burstlens.plans.catalog import all_queries
from burstlens.session import (
    build_session,
    materialize,
    create_literal_df,
    temporary_work,
)
from burstlens.settings import Settings, duration
from burstlens.sources.dump import read_dump
from burstlens.sources.feature_table import FeatureTable
from burstlens.sources.feeds import (
    FEEDS,
    REVISION_CREATE,
    extract_valid_events,
    stream_payload_lines,
)
from burstlens.sources.files import Files
from burstlens.sources.landing import LandingZone
from burstlens.sources.schemas import LABELS
from burstlens.sources.sheets import read_sheet
from burstlens.sources.tables import read_with_schema, stream_with_schema
from burstlens.sources.versioned import VersionedTable
from burstlens.streaming import monitor
from burstlens.streaming.listener import Listener
from burstlens.streaming.scoring import LookbackScorer

type Command = Callable[[SparkSession, Settings, Namespace], None]

_TIME_OPTION = {"type": datetime.fromisoformat, "metavar": "TIME"}
_REQUIRED_PATH_OPTION = {"required": True, "metavar": "PATH"}
_OPTIONS = {
    "family": {"choices": [family.name for family in Settings().families]},
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "--files": {
        **_REQUIRED_PATH_OPTION,
        "nargs": "+",
        "help": "dump files, plain or compressed",
    },
    "--dump": {
        **_REQUIRED_PATH_OPTION,
        "nargs": "+",
        "help": "dump files, *.parquet tables or a loaded store",
    },
    "--added": {
        **_REQUIRED_PATH_OPTION,
        "nargs": "+",
        "help": "the next dump, in any form that --dump takes",
    },
    "--entity": {
        "choices": ENTITIES,
        "default": "revision",
        "help": "whose events to extract",
    },
    "--columns": {
        "required": True,
        "nargs": "+",
        "help": "any of the dump's 74 columns",
    },
    "--titles": {"nargs": "+", "help": "only the pages with these titles"},
    "--first": {**_TIME_OPTION, "help": "only events at or after this time"},
    "--last": {**_TIME_OPTION, "help": "only events at or before this time"},
    "--dump-date": {"required": True, "help": "the dump's name, such as 2025-09"},
    "--previous": {
        "metavar": "PATH",
        "help": "the sheet whose verdicts are carried over",
    },
    "--labels": {**_REQUIRED_PATH_OPTION, "help": "a filled-in sheet"},
    "--version": {
        "required": True,
        "type": int,
        "help": "the sheet's number; higher is newer",
    },
    "--width": {"type": duration, "help": "the bin width, such as 15min or 7h"},
    "--start": {
        **_TIME_OPTION,
        "required": True,
        "help": "the period's first instant, in UTC",
    },
    "--end": {
        **_TIME_OPTION,
        "required": True,
        "help": "the first instant after the period",
    },
    "--counts": {
        **_REQUIRED_PATH_OPTION,
        "help": "the folder for the counts of all pages",
    },
    "--features": {
        **_REQUIRED_PATH_OPTION,
        "help": "a folder written by the features command",
    },
    "--register": {
        "metavar": "PATH",
        "help": "a registry to add the trained forest to",
    },
    "--log": {**_REQUIRED_PATH_OPTION, "help": "the log folder of train or rebuild"},
    "--registry": {
        **_REQUIRED_PATH_OPTION,
        "help": "a registry of forests, or a *.parquet table of trees",
    },
    "--messages": {
        **_REQUIRED_PATH_OPTION,
        "help": "a folder in which Parquet files of raw messages appear",
    },
    "--lines": {
        "action": "store_true",
        "help": "they are JSON lines in a subfolder per feed",
    },
    "--feeds": {
        "nargs": "+",
        "choices": [feed.name for feed in FEEDS],
        "help": "if not all",
    },
    "--keep": {
        "metavar": "SQL",
        "help": "a condition on the flat columns, instead of the rules",
    },
    "--landing": {**_REQUIRED_PATH_OPTION, "help": "the folder of the landing tables"},
    "--summaries": {
        **_REQUIRED_PATH_OPTION,
        "help": "the Parquet table of page summaries",
    },
    "--now": {**_TIME_OPTION, "help": "the current time, if not the clock's"},
    "--fresh": {
        "action": "store_true",
        "help": "empty the tables and replay the lookback",
    },
    "--merge": {
        "action": "store_true",
        "help": "land each event once and quarantine bad ones",
    },
    "--every": {
        "help": "keep running at an interval such as '1 minute'; else catch up and end"
    },
    "--table": {**_REQUIRED_PATH_OPTION, "help": "the folder of one versioned table"},
    "--data": {**_REQUIRED_PATH_OPTION, "help": "a folder of input tables"},
    "--out": {**_REQUIRED_PATH_OPTION, "help": "where to write"},
}


def load_dump(spark: SparkSession, _settings: Settings, args: Namespace) -> None:
    """Load dump files into a typed table and quarantine malformed lines."""
    print(DumpStore(spark, args.out).load(read_dump(spark, args.files), args.dump_date))


def extract(spark: SparkSession, _settings: Settings, args: Namespace) -> None:
    """Write selected columns of a dump's revision, page or user events as Parquet."""
    spec = Extract(args.entity, args.columns, args.titles, args.first, args.last)
    print(spec.write(spark, {args.dump_date: args.files}, args.out))


def merge_dump(spark: SparkSession, _settings: Settings, args: Namespace) -> None:
    """Upsert dump files into a table holding the latest record for each revision."""
    RevisionTable(spark, args.out).merge(read_dump(spark, args.files), args.dump_date)


def extend_counts(spark: SparkSession, _settings: Settings, args: Namespace) -> None:
    """Add a new period's dump to the stored hourly counts."""
    CountStore(spark, args.out).extend(
        _load_revisions(spark, args.dump), args.dump_date
    )


def merge_labels(spark: SparkSession, _settings: Settings, args: Namespace) -> None:
    """Upsert a completed label sheet into a table of the latest valid labels."""
    sheet = _load_label_sheet(spark, args.labels).selectExpr(
        "*", f"{args.version} AS sheet_version"
    )
    LabelTable(spark, args.out).merge(sheet)


def worklist(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Write counts for all pages and the next sheet of burst candidates to label."""
    worklist_args = (args.width or settings.width, settings.rule, settings.domain)
    previous_sheet = _load_label_sheet(spark, args.previous)
    write_worklist(
        _load_revisions(spark, args.dump),
        previous_sheet,
        args.out,
        args.counts,
        *worklist_args,
    )


def features(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Write the feature table for a label sheet."""
    revisions = _load_revisions(spark, args.dump)
    sheet = _load_label_sheet(spark, args.labels)
    write_feature_table(
        revisions, sheet, Period(args.start, args.end), args.out, settings.features
    )


def extend_features(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Incrementally update a feature table with the next dump."""
    existing_revisions = _load_revisions(spark, args.dump)
    new_revisions = _load_revisions(spark, args.added)
    sheet = _load_label_sheet(spark, args.labels)
    period = Period(args.start, args.end)
    extend_feature_table(
        existing_revisions,
        new_revisions,
        sheet,
        period,
        args.features,
        settings.features,
    )


def relink(spark: SparkSession, _settings: Settings, args: Namespace) -> None:
    """Rewrite a label sheet, updating the titles of renamed pages from a dump."""
    repaired = repair_sheet(
        _load_label_sheet(spark, args.labels),
        _load_revisions(spark, args.dump),
        args.out,
    )
    repaired.groupBy("status").count().show()


def panel(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Write gap-filled time series for a sheet's pages, with site-wide metrics, as Parquet."""
    page_panel = Panel(Period(args.start, args.end), args.width or settings.width)
    page_panel.with_site(
        _load_revisions(spark, args.dump), _load_label_sheet(spark, args.labels)
    ).write.parquet(args.out)


def train(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Train, evaluate, log and save one model family."""
    if args.register and args.family != RandomForest.name:
        raise SystemExit("only forests can be registered")
    table = FeatureTable.load(spark, args.features)
    run = training.train(table, settings.family(args.family), args.out)
    print(f"saved {run.model_folder}; on the test rows: {run.test_counts}")
    if args.register:
        print(
            f"registered as version {Registry(spark, args.register).register(run.model)}"
        )


def rebuild(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Run the worklist job, feature job and all four training jobs, skipping up-to-date steps."""
    sheets = (
        _load_label_sheet(spark, args.previous),
        _load_label_sheet(spark, args.labels),
    )
    inputs = (_load_revisions(spark, args.dump), *sheets, Period(args.start, args.end))
    registry = Registry(spark, args.register) if args.register else None
    rebuild_models(*inputs, args.out, settings, registry=registry).show()


def release(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Tune a random forest, register the best model and publish its hot page predictions."""
    run, _ = serving.search_and_publish(
        _load_revisions(spark, args.dump),
        _load_label_sheet(spark, args.labels),
        Period(args.start, args.end),
        Registry(spark, args.registry),
        LandingZone(spark, args.landing),
        read_with_schema(spark, "page_summaries", args.summaries),
        _resolve_now(args),
        args.out,
        settings,
    )
    print(f"released {run.search.best_setting}; on the test rows: {run.test_counts}")


def runs(spark: SparkSession, _settings: Settings, args: Namespace) -> None:
    """Show the selected hyperparameters and test metrics of the latest training runs."""
    compare_runs(read_log(spark, args.log)).orderBy("run_id", ascending=False).show(
        truncate=False
    )


def listen(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Ingest raw feed messages into the landing zone."""
    listener = Listener(
        LandingZone(spark, args.landing),
        [feed for feed in FEEDS if not args.feeds or feed.name in args.feeds],
        args.merge,
        settings.domain,
        settings.namespace,
        settings.lookback,
        keep=F.expr(args.keep) if args.keep else None,
    )
    reset_at = _resolve_now(args) if args.fresh else None
    listener.start(
        _read_message_stream(spark, args), reset_at, args.every
    ).awaitTermination()


def purge(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Delete landing zone rows older than the lookback window."""
    live.purge(
        LandingZone(spark, args.landing), _resolve_now(args), settings.lookback
    ).show()


def classify(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Purge expired rows, classify hot pages with the latest forest and publish a JSON file."""
    zone = LandingZone(spark, args.landing)
    trees = _load_trees(spark, args.registry)
    summaries = read_with_schema(spark, "page_summaries", args.summaries)
    live.classify_and_publish(
        zone, trees, summaries, _resolve_now(args), args.out, settings
    )


def watch(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Update the hot page, alert and hourly metric tables as raw messages arrive."""
    views = [
        monitor.alerts(settings.rule, settings.lookback),
        monitor.arrivals(),
        monitor.site_stats(),
        monitor.page_stats(),
        monitor.peaks(settings.features.peak_slots * settings.features.slot_minutes),
    ]
    feeds = extract_valid_events(
        _read_message_stream(spark, args), settings.domain, settings.namespace
    )
    job = monitor.Monitor(spark, args.out, views, settings.lookback)
    job.start(feeds[REVISION_CREATE], args.every).awaitTermination()


def score(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Update a prediction table over the sliding lookback window as raw messages arrive."""
    scorer = LookbackScorer(
        spark, args.out, lambda: _load_trees(spark, args.registry), settings
    )
    feeds = extract_valid_events(
        _read_message_stream(spark, args), settings.domain, settings.namespace
    )
    scorer.start(feeds, args.every).awaitTermination()


def export(spark: SparkSession, _settings: Settings, args: Namespace) -> None:
    """Export a versioned table's current rows to a new Parquet folder for external tools."""
    read_current_rows(VersionedTable.open(spark, args.table)).write.parquet(args.out)


def superseded(spark: SparkSession, _settings: Settings, args: Namespace) -> None:
    """List a table's folders superseded by purges and upserts, for external cleanup."""
    for folder in VersionedTable.open(spark, args.table).superseded():
        print(folder)


def query(spark: SparkSession, _settings: Settings, args: Namespace) -> None:
    """Run a predefined query over a data folder and write its result to a new Parquet folder."""
    all_queries()[args.name](spark, args.data).write.parquet(args.out)


_COMMANDS: dict[Command, str] = {
    load_dump: "--files --dump-date --out",
    extract: "--files --dump-date --entity --columns --titles --first --last --out",
    merge_dump: "--files --dump-date --out",
    extend_counts: "--dump --dump-date --out",
    merge_labels: "--labels --version --out",
    worklist: "--dump --width --previous --out --counts",
    features: "--dump --labels --start --end --out",
    extend_features: "--dump --added --labels --start --end --features",
    relink: "--dump --labels --out",
    panel: "--dump --labels --width --start --end --out",
    train: "family --features --out --register",
    rebuild: "--dump --previous --labels --start --end --out --register",
    release: "--dump --labels --start --end --registry --landing --summaries --now --out",
    runs: "--log",
    listen: "--messages --lines --feeds --keep --landing --fresh --now --merge --every",
    purge: "--landing --now",
    classify: "--landing --registry --summaries --now --out",
    watch: "--messages --lines --out --every",
    score: "--messages --lines --registry --out --every",
    export: "--table --out",
    superseded: "--table",
    query: "name --data --out",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating one if needed."""
    parser = ArgumentParser(
        prog="burstlens", description="Find and classify bursts of wiki edits."
    )
    parser.add_argument(
        "--settings", metavar="FILE", help="a TOML file of changed parameters"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    settings = Settings.load(args.settings) if args.settings else Settings()
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("burstlens").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    with temporary_work(spark):
        args.command(spark, settings, args)


def _load_revisions(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Load article revisions from history tables, a store's latest dump, or raw dump files.

    Jobs scan revisions several times, so raw text is parsed once and materialized as Parquet.
    """
    if all(map(_is_parquet, paths)):
        return filter_article_events(read_with_schema(spark, "edit_history", *paths))
    if len(paths) == 1 and Files(spark).is_folder(paths[0]):
        store = DumpStore(spark, paths[0])
        if store.dump_dates:
            return store.revisions(store.dump_dates[-1:])
    return materialize(
        filter_article_events(read_dump(spark, paths)).selectExpr(*REVISION_COLUMNS)
    )


def _load_trees(spark: SparkSession, path: str) -> DataFrame:
    if _is_parquet(path):
        return read_with_schema(spark, "model_trees", path)
    return Registry(spark, path).trees()


def _is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _load_label_sheet(spark: SparkSession, path: str | None) -> DataFrame:
    return read_sheet(spark, path) if path else create_literal_df(spark, LABELS)


def _read_message_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.lines:
        return stream_payload_lines(spark, args.messages)
    return stream_with_schema(spark, "feed_messages", args.messages)


def _resolve_now(args: Namespace) -> datetime:
    return args.now or datetime.now(UTC)
