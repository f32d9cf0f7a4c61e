"""The command line: one subcommand for each job."""

import argparse
import datetime
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lodgebook.catalog import discover_queries
from lodgebook.operators.joins import filter_by_keys
from lodgebook.plans.end_to_end import documents_to_room_counts
from lodgebook.plans.export.sql_reports import STAYS_PER_ROOM_SQL, query_export
from lodgebook.plans.export.tables import export_tables
from lodgebook.plans.loading.load import load_store
from lodgebook.plans.loading.retention import erase_expired_guests
from lodgebook.plans.loading.store import DocumentStore
from lodgebook.plans.loading.synthesis import (
    DEFAULT_SEED,
    generate_registrations,
    generate_rooms,
)
from lodgebook.plans.reports.questions import answer_from_store, get_top_spender_cards
from lodgebook.plans.search.index import ALL_TEXTS, DESCRIPTION
from lodgebook.plans.search.saved_searches import (
    BEST_HITS,
    one_request,
    rank_from_index,
    search_index,
)
from lodgebook.schemas import GUEST, ROOM
from lodgebook.session import build_session
from lodgebook.sources.catalogs import read_catalog_files
from lodgebook.sources.csv_export import EXPORT_SCHEMAS
from lodgebook.sources.deliveries import read_deliveries
from lodgebook.sources.envelopes import write_envelopes
from lodgebook.streaming.bookings import DoubleBookingAlerts, GuestVisits
from lodgebook.streaming.guest_feed import FeedHealth, GuestUpsert, LiveArrivals
from lodgebook.streaming.job import read_table_stream
from lodgebook.streaming.phrase_alerts import PhraseAlerts
from lodgebook.streaming.stays import LiveLeaderboard, LiveStayExport

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

STREAMING_JOBS = {
    "guests": GuestUpsert,
    "arrivals": LiveArrivals,
    "feed-health": FeedHealth,
    "stays": LiveStayExport,
    "leaderboard": LiveLeaderboard,
    "double-bookings": DoubleBookingAlerts,
    "visits": GuestVisits,
    "phrase-alerts": PhraseAlerts,
}


def generate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write repeatable test envelopes to TARGET/clients and TARGET/rooms."""
    guests = generate_registrations(
        spark, args.guests, args.rooms, args.as_of, args.seed
    )
    rooms = generate_rooms(
        read_catalog_files(spark, args.catalog), args.rooms, args.seed
    )
    write_envelopes(guests, GUEST, f"{args.target}/clients")
    write_envelopes(rooms, ROOM, f"{args.target}/rooms")


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reset a store, load guest and room envelopes, index their text and rebuild the graph."""
    load_store(spark, args.guests, args.rooms, args.store)


def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge further envelopes into a store by document key, writing only what changes."""
    deliveries = (
        read_deliveries(spark, location) if location else None
        for location in (args.guests, args.rooms)
    )
    DocumentStore(spark, args.store).merge(*deliveries)


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fold the merges of a store into its tables."""
    DocumentStore(spark, args.store).compact()


def erase(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write a store's successor without the guests who last left before a date. Remove the old store yourself."""
    return erase_expired_guests(spark, args.store, args.retain_from, args.successor)


def report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Arrivals by year and room, the number of luxury rooms and the top spender of a store."""
    return answer_from_store(DocumentStore(spark, args.store))


def spender(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """The whole card of a store's top spender, and of the one among the stays that each saved search finds."""
    return get_top_spender_cards(
        DocumentStore(spark, args.store),
        spark.read.parquet(args.searches) if args.searches else None,
    )


def search(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """The documents of a store that hold a phrase, from its text index."""
    index = DocumentStore(spark, args.store).text_index
    return search_index(index, one_request(spark, args.field, args.phrase)).select(
        "doc_key", "phrase_freq"
    )


def rank(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """The documents of a store that best match a phrase, from its text index, with the number of all hits."""
    store = DocumentStore(spark, args.store)
    hits = rank_from_index(
        store.text_index, one_request(spark, args.field, args.phrase), args.size
    ).drop("request_id")
    collection = store.rooms if args.field == DESCRIPTION.name else store.guests
    documents = filter_by_keys(collection.read(), hits.select("doc_key")).select(
        "doc_key", *collection.kind.columns
    )
    return hits.join(documents, "doc_key").orderBy("hit_rank")


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a store's collections as the CSV tables clients, rooms and stayed."""
    export_tables(
        *DocumentStore(spark, args.store).collections(),
        args.target,
        args.strict,
        args.single_files,
    )


def sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run SQL over an export's views clients, rooms and stayed."""
    return query_export(
        spark, args.export, args.text, EXPORT_SCHEMAS if args.declared_types else None
    )


def process(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load, export and count the stays of each room, resuming where an earlier attempt stopped."""
    return documents_to_room_counts(spark, args.guests, args.rooms, args.base)


def stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a continuous job over the Parquet files that land in SOURCE, keeping its tables under BASE."""
    job_class = STREAMING_JOBS[args.job]
    if job_class.static_table and not args.static:
        raise SystemExit(
            f"{args.job} needs --static with the path of the table {job_class.static_table}"
        )
    static = [spark.read.parquet(args.static)] if job_class.static_table else []
    job = job_class(spark, args.base, *static)
    rows = read_table_stream(spark, args.source, job.source, args.files_per_batch)
    if args.every:
        job.writer(rows).trigger(processingTime=args.every).start().awaitTermination()
    else:
        job.catch_up(rows)
    return job.result()


def query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made query over a folder of Parquet tables."""
    return discover_queries()[args.name](spark, args.data_dir)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lodgebook", description="Analytics over guests, rooms and stays."
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--output",
        help="write the whole result to this new Parquet folder instead of showing it",
    )
    parser.add_argument(
        "--show", type=int, default=200, metavar="ROWS", help="how many rows to show"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("list", help="Name the ready-made queries.").set_defaults(
        command=None
    )

    def add(command: Command, *positional: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        sub.set_defaults(command=command)
        for name in positional:
            sub.add_argument(name, metavar=name.upper())
        return sub

    sub = add(generate, "catalog", "target")
    sub.add_argument("--guests", type=int, default=30)
    sub.add_argument("--rooms", type=int, default=30)
    sub.add_argument("--seed", type=int, default=DEFAULT_SEED)
    sub.add_argument(
        "--as-of", type=datetime.date.fromisoformat, default=datetime.date.today()
    )

    add(load, "guests", "rooms", "store")

    sub = add(merge, "store")
    sub.add_argument("--guests")
    sub.add_argument("--rooms")

    add(compact, "store")
    add(erase, "store", "successor").add_argument(
        "--retain-from", type=datetime.date.fromisoformat, required=True
    )
    add(report, "store")
    add(spender, "store").add_argument(
        "--searches", metavar="TABLE", help="a Parquet table of saved searches"
    )

    for command in (search, rank):
        sub = add(command, "store", "phrase")
        sub.add_argument(
            "--field",
            default=DESCRIPTION.name,
            choices=[field.name for field in ALL_TEXTS],
        )
    sub.add_argument("--size", type=int, default=BEST_HITS)

    sub = add(export, "store", "target")
    sub.add_argument(
        "--strict",
        action="store_true",
        help="fail on nulls instead of quarantining their rows",
    )
    sub.add_argument(
        "--single-files", action="store_true", help="also write each table as one file"
    )

    sub = add(sql, "export")
    sub.add_argument(
        "text",
        metavar="TEXT",
        nargs="?",
        default=STAYS_PER_ROOM_SQL,
        help="by default, stays per room",
    )
    sub.add_argument(
        "--declared-types", action="store_true", help="skip the pass that infers types"
    )

    add(process, "guests", "rooms", "base")

    sub = add(stream)
    sub.add_argument("job", choices=STREAMING_JOBS)
    sub.add_argument("source", metavar="SOURCE")
    sub.add_argument("base", metavar="BASE")
    sub.add_argument(
        "--static",
        metavar="TABLE",
        help="the Parquet table of rooms or saved searches that a job needs",
    )
    sub.add_argument("--files-per-batch", type=int, default=100)
    sub.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, e.g. '1 minute'; by default, catch up and stop",
    )

    sub = add(query)
    sub.add_argument("name", metavar="NAME", choices=discover_queries())
    sub.add_argument("data_dir", metavar="DATA_DIR")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command is None:
        for name, function in discover_queries().items():
            print(f"{name:34}{function.__doc__}")
        return

    logging.basicConfig()
    logging.getLogger("lodgebook").setLevel(logging.INFO)
    result = args.command(
        SparkSession.getActiveSession() or build_session(args.master), args
    )
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.show, truncate=False)
