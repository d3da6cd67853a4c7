"""Command-line interface: ``python -m linkflow COMMAND`` or ``spark-submit linkflow/__main__.py COMMAND``."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from linkflow.functions.html import DEFAULT_PREFIX
from linkflow.jobs import corpus, logs, ranking, serving
from linkflow.operators.adjacency import render_graph
from linkflow.operators.corpus import find_corpus_problems, build_object_catalog
from linkflow.operators.generator import RandomSite
from linkflow.operators.graph import LinkGraph
from linkflow.operators.rank import RankSettings
from linkflow.operators.requests import DENIED_COUNTRIES, AccessPolicy
from linkflow.plans.scratch import stage
from linkflow.plans.sizes import choose_partition_count
from linkflow.queries import all_queries
from linkflow.session import build_session
from linkflow.sources import tables
from linkflow.sources.files import list_files, read_files
from linkflow.sources.logs import AuditLog
from linkflow.sources.published import PublishedSite
from linkflow.sources.sites import open_site, read_asked_objects, read_objects
from linkflow.sources.store import Store
from linkflow.sources.topics import open_topic
from linkflow.streaming import audit as audit_streams
from linkflow.streaming import link_upkeep, monitors
from linkflow.streaming import serving as serving_streams
from linkflow.streaming.job import StreamJob

# Option definitions for all commands. Options without a default are required.
OPTIONS: dict[str, dict[str, Any]] = {
    "site": {
        "help": "the object store: a table whose name ends in .parquet, a published site, or a folder of files"
    },
    "names": {"help": "a Parquet table with a column object_name"},
    "inventory": {
        "default": None,
        "help": "a Parquet table of the folder's object_name values, to spare the listing",
    },
    "sizes-only": {"action": "store_true", "default": False, "help": "read no bodies"},
    "prefix": {
        "default": DEFAULT_PREFIX,
        "help": "the folder of the pages within the site",
    },
    "pages": {
        "type": int,
        "default": None,
        "help": "use exactly the pages 0 to PAGES-1",
    },
    "max-refs": {
        "type": int,
        "default": RandomSite.max_refs,
        "help": "a page gets 1 to MAX_REFS-1 links",
    },
    "seed": {
        "type": int,
        "default": RandomSite.seed,
        "help": "the seed of the random draws",
    },
    "top": {"type": int, "default": 5, "help": "how many of the best pages to name"},
    "max-iterations": {
        "type": int,
        "default": RankSettings.max_iterations,
        "help": "stop ranking after this many",
    },
    "vertices": {"help": "a table of page ids"},
    "edges": {"help": "a table of link occurrences"},
    "changes": {"help": "a table of uploads and deletions"},
    "requests": {"help": "a table of web requests"},
    "reload": {
        "action": "store_true",
        "default": False,
        "help": "look each batch's objects up anew",
    },
    "deny": {
        "nargs": "*",
        "default": DENIED_COUNTRIES,
        "metavar": "COUNTRY",
        "help": "the countries to refuse",
    },
    "topic": {"help": "a folder, or kafka://BROKERS/NAME"},
    "messages": {"help": "a table of delivered messages"},
    "lines": {"help": "a table of numbered log lines"},
    "log": {"help": "the folder of the audit log"},
    "clock": {
        "choices": ("now", "published"),
        "default": "now",
        "help": "the time to stamp records with",
    },
    "every": {
        "default": None,
        "help": "keep running, with a batch every so often, such as '10 seconds'",
    },
    "output": {"help": "the folder to write to"},
    "store": {"help": "the output folder of an earlier command"},
    "data": {"help": "a folder of the input tables"},
    "name": {"help": "the name of the query or table"},
    "save": {
        "default": None,
        "help": "write the rows to this new Parquet folder instead of showing some",
    },
}

Command = Callable[[SparkSession, Namespace], None]
COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def command(*options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        COMMANDS[handler.__name__.replace("_", "-")] = handler, options
        return handler

    return register


@command("output", "prefix", "pages", "max-refs", "seed")
def generate(spark: SparkSession, args: Namespace) -> None:
    """Generate a random site (10,000 pages by default) as one HTML file per page."""
    site = RandomSite(
        RandomSite.page_count if args.pages is None else args.pages,
        args.max_refs,
        args.seed,
    )
    _print_json(files=corpus.generate_corpus(spark, site, args.output, args.prefix))


@command("vertices", "edges", "output")
def render(spark: SparkSession, args: Namespace) -> None:
    """Write a table with one HTML page per vertex of a graph."""
    render_graph(*_read_graph_tables(spark, args)).write.parquet(args.output)


@command("site", "prefix", "save")
def catalog(spark: SparkSession, args: Namespace) -> None:
    """List a site's objects with size, checksum and served name."""
    _show_or_write(
        build_object_catalog(read_objects(spark, args.site), args.prefix), args.save
    )


@command("site", "save")
def list_site(spark: SparkSession, args: Namespace) -> None:
    """Recursively list file names and sizes in a directory without reading file contents."""
    _show_or_write(list_files(spark, args.site), args.save)


@command("site", "output", "inventory")
def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish a site for point lookups by object name. Pass OUTPUT as --site to later commands."""
    if args.inventory is None:
        objects = read_objects(spark, args.site)
    else:
        names = _read_object_names(spark, args.inventory)
        objects = stage(
            read_files(
                names.repartition(
                    choose_partition_count(names), "object_name"
                ).distinct(),
                args.site,
            )
        )
    PublishedSite.publish(objects, args.output)


@command("site", "names", "sizes-only", "save")
def fetch(spark: SparkSession, args: Namespace) -> None:
    """Fetch objects by name from a published site."""
    site = PublishedSite.open(spark, args.site)
    names = _read_object_names(spark, args.names)
    _show_or_write(
        site.look_up(names) if args.sizes_only else site.fetch(names), args.save
    )


@command("site", "output", "save")
def sync(spark: SparkSession, args: Namespace) -> None:
    """Write new and changed objects to the OUTPUT directory and report the status of every file."""
    _show_or_write(
        corpus.sync_folder(read_objects(spark, args.site), args.output), args.save
    )


@command("site", "prefix", "save")
def validate(spark: SparkSession, args: Namespace) -> None:
    """List a site's missing, empty and incorrectly encoded pages, and any unexpected files."""
    _show_or_write(
        find_corpus_problems(read_objects(spark, args.site), args.prefix), args.save
    )


@command("site", "prefix", "pages", "top", "max-iterations")
def rank(spark: SparkSession, args: Namespace) -> None:
    """Rank a site and print its degree statistics, top-ranked pages and timings."""
    settings = RankSettings(max_iterations=args.max_iterations)
    report = ranking.rank_corpus(
        spark, args.site, args.prefix, args.pages, args.top, settings
    )
    _print_json(
        **report.summary.first().asDict(),
        read_seconds=round(report.read_seconds, 3),
        rank_seconds=round(report.rank_seconds, 3),
        total_seconds=round(report.total_seconds, 3),
    )


@command("vertices", "edges", "output", "max-iterations")
def rank_graph(spark: SparkSession, args: Namespace) -> None:
    """Rank a graph and write the 'ranks' table, resuming an interrupted run if there is one."""
    graph = LinkGraph.from_edges(*_read_graph_tables(spark, args))
    settings = RankSettings(max_iterations=args.max_iterations)
    result = ranking.rank_resumably(graph, Store(spark, args.output), settings)
    _print_json(
        iterations=result.iterations, rank_sum=result.rank_sum, settled=result.settled
    )


@command("site", "output", "prefix", "pages")
def build_graph(spark: SparkSession, args: Namespace) -> None:
    """Write a site's link graph to the 'vertices' and 'edges' tables."""
    corpus.store_link_graph(
        corpus.read_graph(spark, args.site, args.prefix, args.pages),
        Store(spark, args.output),
    )


@command("site", "output", "prefix", "pages")
def export_pages(spark: SparkSession, args: Namespace) -> None:
    """Export a site as one UTF-8 file per page."""
    _print_json(
        files=corpus.write_pages(
            corpus.read_pages(spark, args.site, args.prefix, args.pages), args.output
        )
    )


@command("site", "changes", "output")
def merge_changes(spark: SparkSession, args: Namespace) -> None:
    """Merge uploads and deletions into the 'objects' table."""
    changes = tables.OBJECT_CHANGES.read(spark, args.changes)
    corpus.merge_changes(
        read_objects(spark, args.site), changes, Store(spark, args.output)
    )


@command("site", "changes", "output")
def history(spark: SparkSession, args: Namespace) -> None:
    """Write every object version and its validity interval to the 'history' table."""
    changes = tables.OBJECT_CHANGES.read(spark, args.changes)
    corpus.store_history(
        read_objects(spark, args.site), changes, Store(spark, args.output)
    )


@command("requests", "site", "topic", "output", "prefix", "deny")
def serve(spark: SparkSession, args: Namespace) -> None:
    """Serve a batch of requests, write OUTPUT/responses and OUTPUT/access_log, and publish denial events."""
    output_paths = f"{args.output}/responses", f"{args.output}/access_log"
    serving.serve_requests(
        spark,
        args.requests,
        args.site,
        args.topic,
        *output_paths,
        _build_access_policy(args),
    )


@command("lines", "output")
def ingest_access_log(spark: SparkSession, args: Namespace) -> None:
    """Ingest raw access log lines into the 'records' and 'rejects' tables."""
    logs.ingest_access_log(
        tables.ACCESS_LINES.read(spark, args.lines), Store(spark, args.output)
    )


@command("lines", "log")
def import_audit_log(spark: SparkSession, args: Namespace) -> None:
    """Import lines from an older audit log into a log directory."""
    AuditLog(spark, args.log).import_lines(tables.AUDIT_LINES.read(spark, args.lines))


@command("messages", "log", "clock")
def audit_backlog(spark: SparkSession, args: Namespace) -> None:
    """Append unprocessed messages to the audit log."""
    messages = tables.TOPIC_MESSAGES.read(spark, args.messages)
    _print_json(
        deliveries=logs.append_backlog(
            messages, AuditLog(spark, args.log), _get_clock_column(args)
        )
    )


@command("lines", "output")
def compact_audit_log(spark: SparkSession, args: Namespace) -> None:
    """Compact audit log lines into the 'events' and 'rejects' tables."""
    logs.compact_audit_log(
        tables.AUDIT_LINES.read(spark, args.lines), Store(spark, args.output)
    )


@command("requests", "site", "topic", "output", "prefix", "deny", "reload", "every")
def serve_stream(spark: SparkSession, args: Namespace) -> None:
    """Serve a stream of requests, write OUTPUT/responses and OUTPUT/access_log, and publish denial events."""
    topic = open_topic(args.topic)
    objects = (
        partial(read_asked_objects, location=args.site)
        if args.reload
        else open_site(spark, args.site)
    )
    requests = tables.WEB_REQUESTS.read_stream(spark, args.requests)
    output_paths = f"{args.output}/responses", f"{args.output}/access_log"
    with _build_stream_job(spark, args) as job:
        serving_streams.serve(
            job, requests, objects, topic, *output_paths, _build_access_policy(args)
        )


@command("requests", "site", "changes", "topic", "output", "prefix", "deny", "every")
def serve_live(spark: SparkSession, args: Namespace) -> None:
    """Like serve-stream, but also apply a stream of uploads and deletions to the site."""
    topic = open_topic(args.topic)
    snapshot = open_site(spark, args.site)
    requests = tables.WEB_REQUESTS.read_stream(spark, args.requests)
    changes = tables.OBJECT_CHANGES.read_stream(
        spark, args.changes, tables.UNLIMITED_FILES
    )
    with _build_stream_job(spark, args) as job:
        serving_streams.serve_live(
            job,
            requests,
            snapshot,
            changes,
            topic,
            args.output,
            _build_access_policy(args),
        )


@command("topic", "log", "output", "clock", "every")
def audit_stream(spark: SparkSession, args: Namespace) -> None:
    """Append denials to the audit log and OUTPUT/alerts; route invalid messages to OUTPUT/rejects and OUTPUT/errors."""
    messages = open_topic(args.topic).subscribe(spark)
    log = AuditLog(spark, args.log)
    alerts_path, rejects_path, errors_path = (
        f"{args.output}/{name}" for name in ("alerts", "rejects", "errors")
    )
    with _build_stream_job(spark, args) as job:
        audit_streams.audit_denials(
            job,
            messages,
            log,
            alerts_path,
            rejects_path,
            _get_clock_column(args),
            errors_path,
        )


@command("topic", "output", "every")
def watch_denials(spark: SparkSession, args: Namespace) -> None:
    """Stream a topic into OUTPUT/archive, OUTPUT/events, OUTPUT/rejects and the 'bursts' table."""
    messages = open_topic(args.topic).subscribe(spark)
    with _build_stream_job(spark, args) as job:
        audit_streams.archive_messages(job, messages, f"{args.output}/archive")
        audit_streams.deduplicate_events(
            job, messages, f"{args.output}/events", f"{args.output}/rejects"
        )
        audit_streams.alert_on_bursts(job, messages, args.output)


@command("lines", "topic", "output", "every")
def pair_denials(spark: SparkSession, args: Namespace) -> None:
    """Join denials in the access log stream to a topic's events and append the matches to OUTPUT/pairs."""
    lines = tables.ACCESS_LINES.read_stream(spark, args.lines)
    messages = open_topic(args.topic).subscribe(spark)
    with _build_stream_job(spark, args) as job:
        audit_streams.join_denials_to_events(job, lines, messages, args.output)


@command("requests", "site", "output", "prefix", "deny", "every")
def watch_traffic(spark: SparkSession, args: Namespace) -> None:
    """Aggregate a request stream into 'outcome_windows', 'object_counters' and 'sessions', each stored in OUTPUT/NAME."""
    requests = tables.WEB_REQUESTS.read_stream(spark, args.requests)
    objects = open_site(spark, args.site)
    with _build_stream_job(spark, args) as job:
        monitors.count_outcomes(
            job,
            requests,
            objects,
            f"{args.output}/{monitors.WINDOWS_TABLE}",
            _build_access_policy(args),
        )
        monitors.count_object_hits(
            job,
            requests,
            objects,
            f"{args.output}/{monitors.COUNTERS_TABLE}",
            _build_access_policy(args),
        )
        monitors.track_sessions(
            job, requests, f"{args.output}/{monitors.SESSIONS_TABLE}"
        )


@command("site", "changes", "output", "prefix", "every")
def watch_links(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the site's link graph in the 'edges' table from a stream of uploads and deletions."""
    objects = read_objects(spark, args.site)
    changes = tables.OBJECT_CHANGES.read_stream(spark, args.changes)
    with _build_stream_job(spark, args) as job:
        link_upkeep.maintain_link_graph(job, objects, changes, args.output, args.prefix)


@command("name", "data", "save")
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query on a data directory."""
    queries = all_queries()
    if args.name not in queries:
        sys.exit(f"no query {args.name!r}; choose from {', '.join(sorted(queries))}")
    _show_or_write(queries[args.name](spark, args.data), args.save)


@command("store", "name", "save")
def table(spark: SparkSession, args: Namespace) -> None:
    """Show or export the current rows of a table maintained by another command."""
    _show_or_write(Store(spark, args.store).read(args.name), args.save)


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    parser = argparse.ArgumentParser(
        "linkflow", description="Link-graph and web-request analytics on Spark."
    )
    subcommands = parser.add_subparsers(
        dest="command", required=True, metavar="COMMAND"
    )
    for name, (handler, options) in COMMANDS.items():
        subcommand = subcommands.add_parser(
            name, help=inspect.getdoc(handler), description=inspect.getdoc(handler)
        )
        subcommand.set_defaults(run=handler)
        for option in options:
            subcommand.add_argument(
                f"--{option}",
                required="default" not in OPTIONS[option],
                **OPTIONS[option],
            )
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    try:
        args.run(build_session(f"linkflow {args.command}"), args)
    except ValueError as error:
        sys.exit(f"linkflow {args.command}: {error}")
    except KeyboardInterrupt:
        sys.exit(f"linkflow {args.command}: stopped")


def _read_graph_tables(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    return tables.GRAPH_VERTICES.read(spark, args.vertices), tables.GRAPH_EDGES.read(
        spark, args.edges
    )


def _read_object_names(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("object_name")


def _build_access_policy(args: Namespace) -> AccessPolicy:
    return AccessPolicy(args.prefix, tuple(args.deny))


def _get_clock_column(args: Namespace) -> Column | None:
    return col("published_at") if args.clock == "published" else None


def _build_stream_job(spark: SparkSession, args: Namespace) -> StreamJob:
    return StreamJob(spark, f"{args.output}/checkpoints", args.every)


def _show_or_write(df: DataFrame, path: str | None) -> None:
    if path is None:
        df.show(truncate=60)
    else:
        df.write.parquet(path)


def _print_json(**fields: object) -> None:
    print(json.dumps(fields))
