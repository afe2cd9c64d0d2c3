"""The command line: the daily run, each of its steps, and the jobs around it."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date
from inspect import getdoc
from textwrap import indent
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from forecourt import schemas
from forecourt.etl import curation, daily
from forecourt.etl.export import export_layers
from forecourt.etl.history import History
from forecourt.plans.catalog import all_plans
from forecourt.plans.workspace import HISTORY_FOLDER
from forecourt.rules import DEFAULT_RULES, Rules
from forecourt.session import build_session
from forecourt.sources import filesystem
from forecourt.sources.definitions import LAYERS
from forecourt.sources.generator import DEFAULT_COUNT, generate_offers
from forecourt.sources.inputs import read_input
from forecourt.sources.jdbc import DatabaseTable
from forecourt.sources.warehouse import Warehouse
from forecourt.streaming.alerts import OutlierAlerts, PriceDropAlerts
from forecourt.streaming.feed import read_feed_stream
from forecourt.streaming.health import FeedHealth
from forecourt.streaming.ingest import CurrentListings, StagingIngest
from forecourt.streaming.market import DailyModelPrices, ListingSpells, SearchBestOffers

EXIT_BATCH_REJECTED = 3

# Each streaming job, with the input tables that it needs besides the feed.
STREAMS = {
    "staging": (StagingIngest, ()),
    "listings": (CurrentListings, ()),
    "daily-prices": (DailyModelPrices, ()),
    "health": (FeedHealth, ()),
    "spells": (ListingSpells, ()),
    "price-drops": (PriceDropAlerts, ()),
    "outliers": (OutlierAlerts, ("ods_listings",)),
    "best-offers": (SearchBestOffers, ("saved_searches", "city_regions")),
}

Arguments = argparse.Namespace


def _location(text: str) -> str:
    """A URI as it is, or a path made absolute."""
    return text if urlparse(text).scheme else os.path.abspath(text)


def _build_rules(args: Arguments) -> Rules:
    return Rules(max_year=args.max_year, strip_comma=args.strip_comma)


def _build_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.namespace, args.keep_versions)


def _build_daily_run(spark: SparkSession, args: Arguments) -> daily.DailyRun:
    return daily.DailyRun(_build_warehouse(spark, args), args.date, _build_rules(args))


def _read_layer(spark: SparkSession, args: Arguments, name: str) -> DataFrame:
    layer = getattr(_build_warehouse(spark, args), name)
    if layer.versions.current() is None:
        raise FileNotFoundError(f"{layer.folder} holds no table")
    return layer.read()


def _load_offers(spark: SparkSession, args: Arguments) -> DataFrame | None:
    if args.offers:
        return spark.read.schema(schemas.OFFERS).parquet(args.offers)
    return (
        None
        if args.generate is None
        else generate_offers(spark, args.generate, args.seed)
    )


def run(spark: SparkSession, args: Arguments) -> None:
    """Run the whole day: write the feed if offers are given, then load, clean and summarise it."""
    day = _build_daily_run(spark, args)
    steps = {
        **day.steps(args.feed, _load_offers(spark, args)),
        "reports": day.build_reports,
    }
    day.run(steps, args.run_id, retry_seconds=args.retry_seconds)


def extract(spark: SparkSession, args: Arguments) -> None:
    """Write collected or generated offers as the CSV feed."""
    daily.extract(_load_offers(spark, args), args.feed, args.date)


def load(spark: SparkSession, args: Arguments) -> None:
    """Replace a staging table with the records of a folder of CSV files."""
    day = _build_daily_run(spark, args)
    day.load(args.feed, day.warehouse.table(args.table, schemas.STAGING))


def transform(spark: SparkSession, args: Arguments) -> int | None:
    """Rebuild the ODS, the mart and the reports from the staging table."""
    day = _build_daily_run(spark, args)
    if not args.strict:
        day.transform()
    elif day.refresh_strictly().causes:
        return EXIT_BATCH_REJECTED
    else:
        day.build_reports()
    return None


def merge(spark: SparkSession, args: Arguments) -> None:
    """Merge the staging table into the ODS by url, and update the mart."""
    _build_daily_run(spark, args).merge(with_mart=True)


def replay(spark: SparkSession, args: Arguments) -> None:
    """Repair the quarantined rows of the staged batch, and move those that pass into the ODS."""
    _build_daily_run(spark, args).replay().groupBy("outcome").count().show()


def curate(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the curated market from the ODS: catalog models, each car once, no outliers."""
    catalog = spark.read.schema(schemas.CATALOG).parquet(args.catalog)
    curation.curate(
        _build_warehouse(spark, args), _read_layer(spark, args, "ods"), catalog
    )


def superseded(spark: SparkSession, args: Arguments) -> None:
    """List the version folders of earlier runs that can be deleted. Nothing is deleted here."""
    feeds = filesystem.list_names(spark, args.feed, ".version=") if args.feed else []
    tables = _build_warehouse(spark, args).superseded(*daily.TABLES, *curation.TABLES)
    for folder in [*tables, *(f"{args.feed}/{name}" for name in feeds)]:
        print(folder)


def dump(spark: SparkSession, args: Arguments) -> None:
    """Write all three layers as CSV files, table definitions and a manifest, for a bulk load."""
    export_layers(
        args.folder, **{name: _read_layer(spark, args, name) for name in LAYERS}
    )


def export(spark: SparkSession, args: Arguments) -> None:
    """Replace a database table with a layer. Credentials come from JDBC_USER and JDBC_PASSWORD."""
    names = {"user": "JDBC_USER", "password": "JDBC_PASSWORD"}
    properties = {
        key: os.environ[name] for key, name in names.items() if name in os.environ
    }
    rows = _read_layer(spark, args, args.layer)
    DatabaseTable(args.url, args.table, properties).replace(rows, LAYERS[args.layer])


def history(spark: SparkSession, args: Arguments) -> None:
    """Add feed records to the archive, and rebuild the history and mart of the days they touch."""
    records = spark.read.schema(schemas.FEED_ARCHIVE).parquet(args.records)
    History(spark, args.folder, _build_rules(args)).update(records)


def retain(spark: SparkSession, args: Arguments) -> None:
    """Fold the history's old days into monthly summaries per listing."""
    History(spark, args.folder).fold_old_days(args.date, args.keep_days)


def stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on the feed records that arrive in a folder."""
    job_class, tables = STREAMS[args.job]
    if tables and not args.data:
        raise SystemExit(f"The job {args.job} needs --data, for {' and '.join(tables)}")
    inputs = [read_input(spark, args.data, name) for name in tables]
    job = job_class(spark, args.folder, *inputs, rules=_build_rules(args))
    feed = read_feed_stream(spark, args.inbox, args.max_files)
    if args.every:
        job.start(feed, processingTime=args.every)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up(feed)


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a plan on a data folder, and show or store its result."""
    spark.conf.set(HISTORY_FOLDER, args.history or "")
    try:
        _write_or_show(all_plans()[args.plan](spark, args.data), args)
    finally:
        spark.conf.unset(HISTORY_FOLDER)


def sql(spark: SparkSession, args: Arguments) -> None:
    """Run a SQL statement on the warehouse's tables, and show or store its result."""
    _build_warehouse(spark, args).register(*daily.TABLES, *curation.TABLES)
    earlier = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(args.namespace)
    try:
        _write_or_show(spark.sql(args.statement), args)
    finally:
        spark.catalog.setCurrentDatabase(earlier)


def _write_or_show(result: DataFrame, args: Arguments) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _format_plan_list() -> str:
    entries = [
        f"{name}\n{indent(getdoc(plan), '    ')}" for name, plan in all_plans().items()
    ]
    return "plans:\n\n" + "\n\n".join(entries)


def build_parser() -> argparse.ArgumentParser:
    """The commands and their options."""
    parser = argparse.ArgumentParser(prog="forecourt", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action: Callable, *groups: Callable) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__
        )
        sub.set_defaults(action=action)
        for add_options in groups:
            add_options(sub)
        return sub

    day = (_warehouse_options, _date_option, _rule_options)
    sub = command(run, *day, _feed_option)
    _add_offer_options(sub, required=False)
    sub.add_argument(
        "--run-id", help="record finished steps, and skip them on a restart"
    )
    sub.add_argument(
        "--retry-seconds", type=float, default=300, help="the wait before a retry"
    )

    _add_offer_options(command(extract, _date_option, _feed_option), required=True)
    command(load, *day, _feed_option).add_argument("--table", default="staging")
    sub = command(transform, *day)
    sub.add_argument(
        "--strict", action="store_true", help="refuse a batch with any flaw"
    )
    command(merge, *day)
    command(replay, *day)
    sub = command(curate, _warehouse_options)
    sub.add_argument(
        "--catalog", required=True, type=_location, help="the car catalog, as Parquet"
    )
    sub = command(superseded, _warehouse_options)
    sub.add_argument("--feed", type=_location, help="a feed folder to look at as well")

    sub = command(dump, _warehouse_options)
    sub.add_argument(
        "--folder", required=True, type=_location, help="where the export is kept"
    )
    sub = command(export, _warehouse_options)
    sub.add_argument("layer", choices=LAYERS)
    sub.add_argument("--url", required=True, help="the database's JDBC URL")
    sub.add_argument("--table", required=True)

    sub = command(history, _rule_options)
    sub.add_argument(
        "--records", required=True, type=_location, help="Parquet feed records"
    )
    sub.add_argument(
        "--folder", required=True, type=_location, help="where the history is kept"
    )

    sub = command(retain, _date_option)
    sub.add_argument(
        "--folder", required=True, type=_location, help="where the history is kept"
    )
    sub.add_argument(
        "--keep-days", type=int, default=30, help="how many days stay as they are"
    )

    sub = command(stream, _rule_options)
    sub.add_argument("job", choices=STREAMS)
    sub.add_argument(
        "--inbox", required=True, type=_location, help="where Parquet files arrive"
    )
    sub.add_argument(
        "--folder", required=True, type=_location, help="for tables and checkpoints"
    )
    sub.add_argument(
        "--data", type=_location, help="a data folder with the job's other inputs"
    )
    sub.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    sub.add_argument(
        "--max-files", type=int, help="the most files to take into one batch"
    )

    sub = command(query, _result_options)
    sub.epilog, sub.formatter_class = (
        _format_plan_list(),
        argparse.RawDescriptionHelpFormatter,
    )
    sub.add_argument(
        "plan", choices=all_plans(), metavar="plan", help="one of those below"
    )
    sub.add_argument("--data", required=True, type=_location, help="the data folder")
    sub.add_argument(
        "--history", type=_location, help="a stored history to take daily prices from"
    )

    sub = command(sql, _warehouse_options, _result_options)
    sub.add_argument("statement", help=f"may name the tables {', '.join(daily.TABLES)}")
    return parser


def _result_options(sub: argparse.ArgumentParser) -> None:
    sub.add_argument(
        "--output", type=_location, help="a new folder for the result, as Parquet"
    )
    sub.add_argument("--rows", type=int, default=20, help="how many rows to show")


def _warehouse_options(sub: argparse.ArgumentParser) -> None:
    sub.add_argument(
        "--warehouse", required=True, type=_location, help="the tables' folder"
    )
    sub.add_argument(
        "--namespace", default="forecourt", help="their database in the catalog"
    )
    sub.add_argument(
        "--keep-versions", type=int, default=1, help="earlier versions to hold on to"
    )


def _date_option(sub: argparse.ArgumentParser) -> None:
    sub.add_argument(
        "--date", type=date.fromisoformat, default=date.today(), help="the run date"
    )


def _feed_option(sub: argparse.ArgumentParser) -> None:
    sub.add_argument(
        "--feed", required=True, type=_location, help="the CSV feed's folder"
    )


def _rule_options(sub: argparse.ArgumentParser) -> None:
    sub.add_argument("--max-year", type=int, default=DEFAULT_RULES.max_year)
    sub.add_argument(
        "--strip-comma", action="store_true", help="drop the comma after a model"
    )


def _add_offer_options(sub: argparse.ArgumentParser, required: bool) -> None:
    source = sub.add_mutually_exclusive_group(required=required)
    source.add_argument("--offers", type=_location, help="collected offers, as Parquet")
    source.add_argument(
        "--generate", type=int, nargs="?", const=DEFAULT_COUNT, metavar="COUNT"
    )
    sub.add_argument("--seed", type=int, default=42, help="for generated offers")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("forecourt").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    return args.action(spark, args) or 0
