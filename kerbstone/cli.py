"""Command-line interface; see ``python -m kerbstone --help``."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import os
import signal
import sys
import threading
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import TypeVar

from pyspark.sql import DataFrame

from kerbstone.model.pages import TOPIC_NAMES
from kerbstone.plans.accounts.credentials import Policy
from kerbstone.plans.accounts.lookups import (
    find_account,
    find_active_sessions,
    find_token,
)
from kerbstone.plans.accounts.replay import replay_requests
from kerbstone.plans.accounts.store import AccountStore
from kerbstone.plans.capture.producer import Producer
from kerbstone.plans.capture.user_caches import get_current_entries
from kerbstone.plans.capture.user_files import parse_user_files
from kerbstone.plans.delivery.dead_letters import retry_own_letters
from kerbstone.plans.delivery.publisher import Publisher
from kerbstone.plans.ingest.bronze import BronzeStore
from kerbstone.plans.ingest.driver_export import export_telemetry
from kerbstone.plans.ingest.landing import Consumer
from kerbstone.plans.ingest.published import BronzeViews
from kerbstone.plans.ingest.replay import WINDOW_SUFFIX, replay_windows
from kerbstone.plans.lake.compaction import compact_bronze
from kerbstone.plans.lake.gold import GoldTables
from kerbstone.plans.lake.refinery import LakeRefresher
from kerbstone.queries import QUERIES_BY_AREA, QUERIES
from kerbstone.session import build_session
from kerbstone.settings import (
    TABLE_FORMATS,
    ConsumerSettings,
    ProducerSettings,
    SettingsError,
)
from kerbstone.sources.bodies import BODY_FORMATS
from kerbstone.sources.database import export_accounts
from kerbstone.sources.documents import read_documents
from kerbstone.sources.tables import stream_table
from kerbstone.sources.topics import StartPosition
from kerbstone.streaming.clock import wall_clock
from kerbstone.streaming.consumer import BronzeStream, FlatStream
from kerbstone.streaming.job import TEND_SECONDS, StreamJob
from kerbstone.streaming.lake import LakeStream
from kerbstone.streaming.live_logins import ActiveLogins
from kerbstone.streaming.live_telemetry import (
    DistinctEvents,
    driver_states,
    window_summaries,
)
from kerbstone.streaming.monitoring import ConsumptionCounters, SchemaAlerts
from kerbstone.streaming.open_buckets import OpenBuckets
from kerbstone.streaming.producer import EventStream, PageStream
from kerbstone.streaming.window_closing import WindowClosing

Settings = TypeVar("Settings", ProducerSettings, ConsumerSettings, Policy)

PRODUCER_STREAMS = {"pages": PageStream, "events": EventStream}
CONSUMER_STREAMS = {
    "bronze": BronzeStream,
    "lake": LakeStream,
    "flat": FlatStream,
    "counters": ConsumptionCounters,
    "schema-alerts": SchemaAlerts,
}
LIVE_TABLES = {
    "window-summaries": window_summaries,
    "driver-states": driver_states,
    "distinct-events": DistinctEvents,
}
CLOCK_DRIVEN_STREAMS = {"windows": WindowClosing, "buckets": OpenBuckets}


def list_queries(args: argparse.Namespace) -> None:
    """List the available queries."""
    for area, queries in QUERIES_BY_AREA.items():
        print(area)
        for query in queries:
            print(f"  {query.__name__:30} {inspect.getdoc(query).splitlines()[0]}")


def run_query(args: argparse.Namespace) -> DataFrame:
    """Run a query on the tables in a directory."""
    query = QUERIES[args.query]
    accepts_target = "target" in inspect.signature(query).parameters
    if args.target and not accepts_target:
        raise SettingsError(
            f"{args.query} keeps no tables; use --output to store its result"
        )
    return query(
        build_session(),
        args.data_dir,
        **({"target": args.target} if accepts_target else {}),
    )


def produce(args: argparse.Namespace) -> DataFrame | None:
    """Publish captured pages in one batch, or pages or decoded events as a stream."""
    args.topic_names = args.topics and dict(zip(TOPIC_NAMES, args.topics))
    settings = _build_settings(ProducerSettings, args)
    if not args.stream and not args.follow:
        return Producer(build_session(), settings).produce()
    _run_stream(
        PRODUCER_STREAMS[args.stream or "pages"](build_session(), settings), args
    )
    return None


def retry(args: argparse.Namespace) -> DataFrame:
    """Republish a stopped producer's dead letters; a running producer retries its own."""
    settings = _build_settings(ProducerSettings, args)
    spark = build_session()
    stop_event = _install_stop_handlers() if args.follow else None
    while True:
        # Create a new publisher to pick up schemas registered since the last attempt.
        outcomes = retry_own_letters(Publisher(spark, settings))
        if stop_event is None or stop_event.wait(args.interval):
            return outcomes.groupBy("topic", "outcome").count()


def consume(args: argparse.Namespace) -> None:
    """Stream topics into bronze or another sink."""
    settings = _build_settings(ConsumerSettings, args)
    _run_stream(CONSUMER_STREAMS[args.into](build_session(), settings), args)


def backfill(args: argparse.Namespace) -> DataFrame:
    """Load all retained messages into bronze in one batch."""
    settings = _build_settings(ConsumerSettings, args)
    return Consumer(build_session(), settings).backfill()


def replay(args: argparse.Namespace) -> DataFrame:
    """Replay a directory of saved window files, appending the records missing from bronze."""
    spark = build_session()
    files = read_documents(spark, args.files, "failed_window", f"*{WINDOW_SUFFIX}")
    return replay_windows(files, BronzeStore(spark, args.target))


def compact(args: argparse.Namespace) -> None:
    """Compact bronze and gold into fewer, larger files; stop the consumer and refine jobs first."""
    spark = build_session()
    compact_bronze(BronzeStore(spark, args.target))
    GoldTables(spark, args.target).fold()


def refine(args: argparse.Namespace) -> None:
    """Refresh silver and gold from the data a consumer has written to bronze."""
    refresher = LakeRefresher(BronzeStore(build_session(), args.target), args.target)
    stop_event = _install_stop_handlers() if args.follow else None
    refresher.catch_up()
    while stop_event and not stop_event.wait(args.interval):
        refresher.catch_up()


def hand_out(args: argparse.Namespace) -> DataFrame:
    """Publish the bronze views and export telemetry for a driver, session or list of drivers."""
    if bool(args.drivers) == bool(args.driver or args.session):
        raise SettingsError("give either --drivers, or --driver, --session or both")
    spark = build_session()
    views = BronzeViews(spark, args.database)
    views.publish(BronzeStore(spark, args.target))
    if args.drivers:
        telemetry_df = views.of_drivers(spark.read.parquet(args.drivers))
    else:
        telemetry_df = views.select(args.driver, args.session)
    return (
        export_telemetry(telemetry_df, args.to).groupBy("usuario_id", "topic").count()
    )


def close(args: argparse.Namespace) -> None:
    """Emit windows or buckets of decoded events as they close, based on arrival time."""
    events = stream_table(
        build_session(), args.data_dir, "telemetry_events", args.files_per_batch
    )
    stream = CLOCK_DRIVEN_STREAMS[args.what](events, args.target, live_clock=wall_clock)
    _run_stream(stream, args)
    if args.for_good:
        stream.shut_down()


def live(args: argparse.Namespace) -> None:
    """Maintain a live table of decoded events or logins."""
    spark = build_session()
    if args.table in LIVE_TABLES:
        events = stream_table(
            spark, args.data_dir, "telemetry_events", args.files_per_batch
        )
        _run_stream(LIVE_TABLES[args.table](events, args.target), args)
    else:
        _run_stream(ActiveLogins(spark, args.data_dir, args.target, Policy()), args)


def accounts(args: argparse.Namespace) -> DataFrame:
    """Apply pending account requests; new tokens derive from KERBSTONE_TOKEN_SECRET if set."""
    args.token_secret = os.environ.get("KERBSTONE_TOKEN_SECRET")
    policy = _build_settings(Policy, args)
    store = AccountStore(build_session(), args.data_dir, args.target)
    replay_requests(store, policy, args.until)
    return store.decisions().groupBy("endpoint", "outcome").count()


def find(args: argparse.Namespace) -> DataFrame:
    """Look up an account by email or, if none is given, a refresh token read from stdin."""
    store = AccountStore(build_session(), args.data_dir, args.target)
    return (
        find_account(store, args.email)
        if args.email
        else find_token(store, sys.stdin.read())
    )


def logins(args: argparse.Namespace) -> DataFrame:
    """List the active sessions of the account with the given email."""
    store = AccountStore(build_session(), args.data_dir, args.target)
    return find_active_sessions(
        store, find_account(store, args.email).selectExpr("id AS user_id")
    )


def export(args: argparse.Namespace) -> None:
    """Export the account database, connecting with KERBSTONE_DB_USER and KERBSTONE_DB_PASSWORD."""
    env_vars = {"user": "KERBSTONE_DB_USER", "password": "KERBSTONE_DB_PASSWORD"}
    credentials = {
        key: os.environ[name] for key, name in env_vars.items() if name in os.environ
    }
    export_accounts(build_session(), args.url, args.data_dir, credentials)


def users(args: argparse.Namespace) -> DataFrame:
    """List cached users from a directory with one subdirectory and user file per machine."""
    files = read_documents(build_session(), args.files, "user_cache", "*.json")
    return get_current_entries(parse_user_files(files)).orderBy(
        "machine_uid", "entry_no"
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "kerbstone", description="Racing telemetry on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable, *required: str
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        sub.set_defaults(action=action)
        for option in required:
            sub.add_argument(option, required=True)
        if "DataFrame" in inspect.signature(action).return_annotation:
            sub.add_argument(
                "--output", help="new folder for the result; it is shown if not given"
            )
        return sub

    def add_follow_options(sub: argparse.ArgumentParser, seconds: float = 1) -> None:
        sub.add_argument(
            "--follow", action="store_true", help="go on until SIGINT or SIGTERM"
        )
        sub.add_argument(
            "--interval", type=float, default=seconds, help="seconds between batches"
        )

    add_command("list", list_queries)

    sub = add_command("run", run_query, "--data-dir")
    sub.add_argument("query", choices=QUERIES, metavar="query")
    sub.add_argument("--target", help="where a query that writes keeps its tables")

    produce_parser = add_command("produce", produce, "--data-dir", "--target")
    produce_parser.add_argument("--stream", choices=PRODUCER_STREAMS)
    produce_parser.add_argument(
        "--topics", nargs=len(TOPIC_NAMES), metavar=tuple(TOPIC_NAMES)
    )
    produce_parser.add_argument("--body-format", choices=BODY_FORMATS)
    produce_parser.add_argument("--files-per-batch", type=int)
    retry_parser = add_command("retry", retry, "--data-dir", "--target")
    for sub, seconds in ((produce_parser, 1), (retry_parser, TEND_SECONDS)):
        sub.add_argument(
            "--broker", help="kafka://host:port[,host:port...] or a folder"
        )
        add_follow_options(sub, seconds)

    consume_parser = add_command("consume", consume, "--broker", "--target")
    consume_parser.add_argument("--into", choices=CONSUMER_STREAMS, default="bronze")
    consume_parser.add_argument(
        "--start", type=_start, help="earliest, latest or an ISO time"
    )
    consume_parser.add_argument("--batch-limit", type=int)
    add_follow_options(consume_parser, 60)
    for sub in (
        consume_parser,
        add_command("backfill", backfill, "--broker", "--target"),
    ):
        sub.add_argument("--topics", nargs="+")
        sub.add_argument("--window-seconds", type=int)
        sub.add_argument("--registry-dir")
        sub.add_argument("--hold-unregistered", action="store_true")
        sub.add_argument("--body-format", choices=BODY_FORMATS)
        sub.add_argument("--table-format", choices=TABLE_FORMATS)
        sub.add_argument("--database", help="keep bronze published in this database")

    add_command("replay", replay, "--files", "--target")
    add_command("compact", compact, "--target")
    add_follow_options(add_command("refine", refine, "--target"), 60)

    sub = add_command("hand-out", hand_out, "--target", "--to")
    sub.add_argument("--driver")
    sub.add_argument("--session")
    sub.add_argument("--drivers", help="Parquet table with a column usuario_id")
    sub.add_argument("--database", default="bronze")

    sub = add_command("close", close, "--data-dir", "--target")
    sub.add_argument("what", choices=CLOCK_DRIVEN_STREAMS)
    sub.add_argument(
        "--files-per-batch", type=int, help="limit on a micro-batch of events"
    )
    sub.add_argument(
        "--for-good", action="store_true", help="at the end, close all that is open"
    )
    add_follow_options(sub)

    sub = add_command("live", live, "--data-dir", "--target")
    sub.add_argument("table", choices=[*LIVE_TABLES, "active-logins"])
    sub.add_argument(
        "--files-per-batch", type=int, help="limit on a micro-batch of events"
    )
    add_follow_options(sub)

    sub = add_command("accounts", accounts, "--data-dir", "--target")
    sub.add_argument("--until", type=datetime.fromisoformat)
    sub.add_argument("--session-hours", type=int)
    sub.add_argument("--token-hours", type=int)

    add_command("find", find, "--data-dir", "--target").add_argument("--email")
    sub = add_command("logins", logins, "--data-dir", "--target")
    sub.add_argument("--email", required=True)
    add_command("export", export, "--url", "--data-dir")
    add_command("users", users, "--files")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("kerbstone").setLevel(logging.INFO)
    try:
        result = args.action(args)
    except SettingsError as error:
        parser.error(str(error))
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _build_settings(settings_cls: type[Settings], args: argparse.Namespace) -> Settings:
    """Build settings from CLI options with matching names, using defaults for unset options."""
    options = {
        field.name: getattr(args, field.name, None)
        for field in dataclasses.fields(settings_cls)
    }
    return settings_cls(
        **{name: value for name, value in options.items() if value is not None}
    )


def _start(text: str) -> StartPosition:
    return text if text.isalpha() else datetime.fromisoformat(text)


def _install_stop_handlers() -> threading.Event:
    stop_event = threading.Event()
    for signal_number in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signal_number, lambda *_: stop_event.set())
    return stop_event


def _run_stream(stream: StreamJob, args: argparse.Namespace) -> None:
    if args.follow:
        stream.follow(_install_stop_handlers(), args.interval)
    else:
        stream.drain()
