"""Command-line interface: ``python -m haggle <command>`` or ``spark-submit haggle/__main__.py <command>``."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from haggle.operators.enrichment import enrich
from haggle.plans import crawl, feeds, market, posts, queue
from haggle.queries import QUERIES
from haggle.schemas import TABLE_SCHEMAS
from haggle.session import start_session
from haggle.settings import CATALOG
from haggle.sources.database import Database, DatabaseTable
from haggle.sources.deliveries import watch_deliveries
from haggle.sources.store import ParquetTable, VersionedTable
from haggle.sources.tables import read_feeds, read_pages, read_table
from haggle.streaming.listings import clean_feed_files

_DATA_HELP = "the folder of input tables"
_TABLE_HELP = "a Parquet folder, or a table name if --database is given"


def _table(
    spark: SparkSession, database_url: str | None, location: str, kind: str
) -> ParquetTable | DatabaseTable:
    """Return the queue or posts table, backed by Parquet or by JDBC with credentials from the environment."""
    if not database_url:
        return ParquetTable(spark, location, TABLE_SCHEMAS[kind])
    env_vars = {"user": "HAGGLE_DB_USER", "password": "HAGGLE_DB_PASSWORD"}
    creds = {
        option: os.environ[name]
        for option, name in env_vars.items()
        if name in os.environ
    }
    return Database(spark, database_url, creds).table(
        location, TABLE_SCHEMAS[kind], assigns_ids=kind == "url_queue"
    )


def _write_or_show(df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.output:
        df.write.parquet(arguments.output)
    else:
        df.show()


def _discover(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = queue.enqueue_all_links if arguments.all_links else queue.enqueue_new_listings
    terms = read_table(spark, arguments.data, "search_terms")
    pages = read_pages(spark, arguments.data, "search")
    queue_table = _table(spark, arguments.database, arguments.queue, "url_queue")
    print(f"Queued {job(terms, pages, queue_table).count()} rows")


def _extract(spark: SparkSession, arguments: argparse.Namespace) -> None:
    queued_urls = _table(spark, arguments.database, arguments.queue, "url_queue").read()
    pages = read_pages(spark, arguments.data, "product")
    posts_table = _table(spark, arguments.database, arguments.posts, "posts")
    new_posts = posts.resume_extraction(
        queued_urls, pages, posts_table, VersionedTable(spark, arguments.rejects)
    )
    print(f"Stored {new_posts.count()} posts")


def _clean(spark: SparkSession, arguments: argparse.Namespace) -> None:
    run = feeds.clean_product_files(
        spark,
        arguments.base,
        arguments.product,
        arguments.number,
        output=arguments.output,
    )
    print(f"Cleaned {run.raw_rows} rows to {run.cleaned_rows} in {run.path}")


def _enrich(spark: SparkSession, arguments: argparse.Namespace) -> None:
    if arguments.listings.endswith(".csv"):
        listings = feeds.read_cleaned_csv(spark, arguments.listings)
    else:
        listings = _table(spark, arguments.database, arguments.listings, "posts").read()
    _write_or_show(enrich(listings, arguments.family), arguments)


def _crawl(spark: SparkSession, arguments: argparse.Namespace) -> None:
    pages = [read_pages(spark, arguments.data, kind) for kind in ("search", "product")]
    run = crawl.process_crawl(
        read_table(spark, arguments.data, "search_terms"), *pages, arguments.stages
    )
    for stage, row_count in run.row_counts.items():
        print(f"{stage}: {row_count} rows")


def _publish(spark: SparkSession, arguments: argparse.Namespace) -> None:
    tables = market.publish_market_reports(
        read_feeds(spark, arguments.data), arguments.tables
    )
    print(f"Published the offers and {len(tables)} reports")


def _watch(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = clean_feed_files(
        watch_deliveries(spark, arguments.incoming), arguments.tables
    )
    if arguments.every:
        job.start(processingTime=arguments.every).awaitTermination()
    else:
        print(f"The cleaned table holds {job.catch_up().count()} listings")


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    _write_or_show(QUERIES[arguments.query](spark, arguments.data), arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="haggle", description="Spark jobs for second-hand phone listings."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, action: Callable | None, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        return subparser

    discover_parser = add_command(
        "discover", _discover, "queue the listings on stored search pages"
    )
    discover_parser.add_argument("data", help=_DATA_HELP)
    discover_parser.add_argument("queue", help=_TABLE_HELP)
    discover_parser.add_argument(
        "--all-links",
        action="store_true",
        help="also queue listings that are queued already",
    )

    extract_parser = add_command(
        "extract", _extract, "store a post for each queue row that has none yet"
    )
    extract_parser.add_argument("data", help=_DATA_HELP)
    extract_parser.add_argument("queue", help=_TABLE_HELP)
    extract_parser.add_argument("posts", help=_TABLE_HELP)
    extract_parser.add_argument(
        "rejects", help="the folder for queue rows that give no post"
    )

    clean_parser = add_command("clean", _clean, "clean one product's four CSV feeds")
    clean_parser.add_argument("base", help="the folder of CSV files")
    clean_parser.add_argument("product", help="such as iphone")
    clean_parser.add_argument("number", help="such as 14")
    clean_parser.add_argument(
        "--output",
        help="the folder for the CSV, in place of <product><number>_filtering.csv",
    )

    enrich_parser = add_command("enrich", _enrich, "build one family's attribute table")
    enrich_parser.add_argument(
        "listings", help=f"a cleaned CSV, or posts in {_TABLE_HELP}"
    )
    enrich_parser.add_argument("family", choices=CATALOG.names)

    crawl_parser = add_command("crawl", _crawl, "run all four stages, or resume them")
    crawl_parser.add_argument("data", help=_DATA_HELP)
    crawl_parser.add_argument("stages", help="the folder for the stages' tables")

    publish_parser = add_command(
        "publish", _publish, "refresh the table of offers and all market reports"
    )
    publish_parser.add_argument("data", help=_DATA_HELP)
    publish_parser.add_argument("tables", help="the folder for the published tables")

    watch_parser = add_command(
        "watch", _watch, "clean the CSV files that arrive in a folder"
    )
    watch_parser.add_argument("incoming", help="the watched folder")
    watch_parser.add_argument(
        "tables",
        help="the folder for the cleaned and quarantined rows and the checkpoint",
    )
    watch_parser.add_argument(
        "--every",
        help="such as '5 minutes'; without it the job stops once it has caught up",
    )

    run_parser = add_command("run", _run_query, "run a query on a data folder")
    run_parser.add_argument(
        "query",
        choices=QUERIES,
        metavar="query",
        help="a name that the list command shows",
    )
    run_parser.add_argument("data", help=_DATA_HELP)

    add_command("list", None, "show the queries")

    for subparser in (discover_parser, extract_parser, enrich_parser):
        subparser.add_argument(
            "--database",
            help="a JDBC URL; log in with HAGGLE_DB_USER and HAGGLE_DB_PASSWORD",
        )
    for subparser in (enrich_parser, run_parser):
        subparser.add_argument(
            "--output", help="a new Parquet folder; without it 20 rows are shown"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    arguments = _build_parser().parse_args(argv)
    if arguments.action is None:
        for name, query in QUERIES.items():
            print(f"{name:26}{inspect.getdoc(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("haggle").setLevel(logging.INFO)
    arguments.action(start_session(), arguments)
