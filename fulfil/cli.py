"""Command-line interface: ``python -m fulfil <command>``."""

import argparse
import logging
import re
import sys
from collections.abc import Callable, Sequence
from difflib import get_close_matches
from itertools import groupby

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fulfil.catalog import QUERIES
from fulfil.jobs import query_library, refresh, star_schema
from fulfil.operators.dashboards import NO_FILTERS, Slicers
from fulfil.operators.enrichment import with_master_data
from fulfil.operators.measures import evaluate
from fulfil.operators.quality import QualityError
from fulfil.session import build_session
from fulfil.sources.files import write_csv
from fulfil.sources.inputs import Inputs
from fulfil.sources.schemas import DIMENSION_KEYS
from fulfil.sources.snapshots import publish_snapshot
from fulfil.sources.storage import Location
from fulfil.streaming.feed import read_feed
from fulfil.streaming.hourly_activity import HourlyActivity
from fulfil.streaming.ingest import OrderIngest
from fulfil.streaming.reorder_alerts import ReorderAlerts
from fulfil.streaming.sla_breaches import SlaBreaches
from fulfil.streaming.warehouse_kpis import WarehouseKpis

_STREAMS = {
    job.name: job
    for job in (OrderIngest, WarehouseKpis, HourlyActivity, ReorderAlerts, SlaBreaches)
}


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        _print_catalog()
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("fulfil").setLevel(logging.INFO)
    try:
        options.run(build_session(options.master), options).show(
            options.rows, truncate=40
        )
    except (AnalysisException, FileNotFoundError, QualityError, ValueError) as error:
        message = error.getMessage() if isinstance(error, AnalysisException) else error
        print(f"fulfil: {message}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "fulfil", description="Order-fulfilment analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(
        name: str, run: Callable, needs_input: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        subparser.add_argument(
            "--master", help="Spark master, if not started by spark-submit"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="result rows to print"
        )
        if needs_input:
            subparser.add_argument(
                "--input", required=True, help="folder of the input tables"
            )
        return subparser

    refresh_cmd = add_command("refresh", _run_refresh)
    refresh_cmd.add_argument(
        "--output", required=True, help="folder for all tables and reports"
    )
    refresh_cmd.add_argument(
        "--strict", action="store_true", help="stop if an order breaks a rule"
    )

    def add_source_args(subparser: argparse.ArgumentParser) -> argparse.ArgumentParser:
        source = subparser.add_mutually_exclusive_group(required=True)
        source.add_argument("--input", help="folder of the input tables")
        source.add_argument(
            "--model", help="output folder of a refresh, to read its star schema"
        )
        return subparser

    query = add_source_args(add_command("query", _run_query, needs_input=False))
    query.add_argument("name", type=_validate_query_name, help="see the list command")
    query.add_argument("--output", help="folder for the result")
    query.add_argument("--files", help="folder of order files, for ingest_order_files")
    for slicer in ("quarter", "region", "category"):
        query.add_argument(
            f"--{slicer}", nargs="+", default=(), help="a dashboard slicer's values"
        )

    measure = add_source_args(
        add_command("measure", _evaluate_measures, needs_input=False)
    )
    measure.add_argument("measures", nargs="+", metavar="MEASURE")
    measure.add_argument(
        "--by", nargs="+", default=[], help="such as region or product.brand"
    )
    measure.add_argument("--where", default="true", help="SQL condition on the orders")

    sql = add_command("sql", _run_sql, needs_input=False)
    sql.add_argument("statement")
    sql.add_argument("--model", required=True, help="output folder of a refresh")

    stream = add_command("stream", _stream)
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument(
        "--output", required=True, help="folder for the table and its checkpoint"
    )
    stream.add_argument(
        "--every", help="keep polling at this interval, such as '1 minute'"
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="most feed files in one batch"
    )
    return parser


def _validate_query_name(text: str) -> str:
    if text not in QUERIES:
        suggestions = (
            ", ".join(get_close_matches(text, QUERIES)) or "see the list command"
        )
        raise argparse.ArgumentTypeError(f"no query is named {text!r} ({suggestions})")
    return text


def _print_catalog() -> None:
    for topic, names in groupby(QUERIES, key=lambda name: QUERIES[name].topic):
        print(topic)
        for name in names:
            print(f"  {name:<30} {QUERIES[name].summary}")


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Clean the orders, write every report and load the star schema; resumes a stopped run."""
    inputs = Inputs(spark, options.input)
    output_dir = Location(spark, options.output)
    return refresh.full_refresh(inputs, output_dir, options.strict)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run one named query or job."""
    query = QUERIES[options.name]
    slicers = Slicers(options.quarter, options.region, options.category)
    optional_args = {
        "files_dir": options.files,
        "slicers": slicers != NO_FILTERS and slicers,
    }
    kwargs = {name: value for name, value in optional_args.items() if value}
    if unsupported := [name for name in kwargs if not query.accepts(name)]:
        raise ValueError(f"{options.name} takes no {' and no '.join(unsupported)}")
    if query.accepts("model_dir"):
        kwargs["model_dir"] = options.model
    if query.accepts("output_dir"):
        kwargs["output_dir"] = options.output

    def execute_query() -> DataFrame:
        if options.model and "model_dir" not in kwargs:
            return query_library.answer(_open_star_schema(spark, options), options.name)
        return query.run(spark, options.input, **kwargs)

    if options.output and "output_dir" not in kwargs:
        with publish_snapshot(spark, options.output, options.name) as folder:
            return write_csv(execute_query(), folder)
    return execute_query()


def _open_star_schema(
    spark: SparkSession, options: argparse.Namespace
) -> dict[str, DataFrame]:
    return star_schema.open_current(Location(spark, options.model))


def _evaluate_measures(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Evaluate KPI measures under any grouping and filter, also on master-data columns."""
    load = (
        _open_star_schema(spark, options).get
        if options.model
        else Inputs(spark, options.input).table
    )
    aliases = re.findall(r"(\w+)\.", " ".join([*options.by, options.where]))
    dim_names = [
        name
        for name, key in DIMENSION_KEYS.items()
        if key.removesuffix("_id") in aliases
    ]
    orders = load("fact_orders" if options.model else "raw_orders")
    orders = with_master_data(orders, {name: load(name) for name in dim_names})
    group_cols = [F.expr(expr) for expr in options.by]
    result = evaluate(orders, options.measures, group_cols, F.expr(options.where))
    return result.orderBy(*range(1, len(group_cols) + 1)) if group_cols else result


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run Spark SQL on the loaded star schema and its views."""
    star_schema.register_views(_open_star_schema(spark, options))
    return spark.sql(options.statement)


def _stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a streaming job on the change feed, from where it last stopped."""
    inputs = Inputs(spark, options.input)
    job_class = _STREAMS[options.name]
    master_data = (
        (inputs.products, inputs.suppliers) if job_class is ReorderAlerts else ()
    )
    job = job_class(Location(spark, options.output), *master_data)
    feed = read_feed(inputs.location("order_updates"), options.files_per_batch)
    job.start(feed, options.every).awaitTermination()
    return job.result()
