"""The command line. Each command returns the process's exit status, or nothing if it succeeded."""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from starmart.catalog import all_queries, stored_queries
from starmart.functions.ages import DEFAULT_AS_OF
from starmart.functions.dates import MONTH_NAMES
from starmart.operators.constraints import ConstraintError
from starmart.plans.presentation import load as presentation
from starmart.plans.quarantine import require_empty_quarantines
from starmart.plans.staging import by_order
from starmart.plans.staging.load import stage_files, stage_tables, stage_tables_by_order
from starmart.plans.warehouse import fact, increment, rebanding, updates
from starmart.plans.warehouse.load import (
    closing_report,
    load_from_files,
    register_layers,
)
from starmart.plans.warehouse.star import PublishedStar, filter_sales_by_period
from starmart.plans.warehouse.strict import run_strict_load
from starmart.reports.mart import rebuild_weekly_mart
from starmart.session import (
    build_session,
    apply_session_defaults,
    tune_shuffle_partitions,
)
from starmart.sources import metastore
from starmart.sources.feeds import ALL_FEEDS, CUSTOMER_EXTRACTS, FILE_DROPS
from starmart.sources.raw import Tables, open_database, open_folder
from starmart.sources.store import TableStore

_MAX_DISPLAY_ROWS = 50
_FACT_PARTITIONS = {"year": fact.BY_YEAR, "day": fact.BY_DAY}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    try:
        return options.run(options) or 0
    except ConstraintError as violations:
        print(f"Nothing was published. {violations}", file=sys.stderr)
        return 1


def load_warehouse(options: Namespace) -> int:
    """Load the warehouse from the eight feed files."""
    if options.register_staging:
        register_layers(
            _open_store(options),
            options.register or "dw",
            options.register_staging,
            options.analyze,
        )
    warehouse = _open_target_store(options)
    arrangement = _FACT_PARTITIONS.get(options.fact_by)
    star = {
        "as_of": options.as_of,
        "loaded_at": options.loaded_at,
        "arrangement": arrangement,
    }
    if not options.strict:
        load_from_files(
            options.files,
            warehouse,
            run_id=options.run_id,
            encoding=options.encoding,
            **star,
        )
        return 0
    # A refused load is repeated on mended files, so it must not resume from the tables of this one.
    draft = warehouse.draft(rebuild=True)
    stage_files(options.files, draft, cleansed=True, encoding=options.encoding)
    require_empty_quarantines(draft)
    verdict = run_strict_load(feeds=draft, draft=draft, **star)
    verdict.show()
    return 0 if verdict.first().published else 1


def add_files(options: Namespace) -> None:
    """Add received transaction files to a warehouse that was loaded from feed files."""
    warehouse = _open_target_store(options)
    increment.add_transaction_files(
        warehouse, _open_input_tables(options)[FILE_DROPS], warehouse, options.loaded_at
    )
    closing_report(warehouse)


def update_masters(options: Namespace) -> None:
    """Apply later master extracts to a warehouse that was loaded from feed files, and restate the affected sales."""
    warehouse = _open_target_store(options)
    updates.update_masters(
        warehouse,
        _open_input_tables(options),
        warehouse,
        options.as_of,
        options.loaded_at,
    )
    closing_report(warehouse)


def update_customers(options: Namespace) -> None:
    """Update only the warehouse's customers from later extracts, keeping their keys."""
    updates.update_customers(
        _open_input_tables(options)[CUSTOMER_EXTRACTS],
        _open_target_store(options),
        options.as_of,
    )


def reband(options: Namespace) -> None:
    """Give a published warehouse other age bands, and move its customers and sales to them."""
    warehouse = _open_target_store(options)
    rebanding.reassign_age_bands(
        warehouse.spark.read.csv(options.bands, sep=";", header=True), warehouse
    )


def rebuild_mart(options: Namespace) -> None:
    """Rebuild the weekly summary of a published warehouse, or one year of it."""
    warehouse = _open_store(options)
    star = (
        PublishedStar(warehouse)
        if options.year is None
        else PublishedStar.of_year(warehouse, options.year)
    )
    rebuild_weekly_mart(star, TableStore(warehouse.spark, options.marts), options.year)


def stage(options: Namespace) -> None:
    """Copy the nine raw tables into a staging store."""
    copy = stage_tables_by_order if options.by_order else stage_tables
    copy(_open_input_tables(options), ALL_FEEDS, _open_target_store(options))


def restage(options: Namespace) -> None:
    """Lay out staged transactions anew, after many increments or stream batches have added small files."""
    by_order.restage(_open_target_store(options))


def load_presentation(options: Namespace) -> None:
    """Load the presentation star from the nine raw tables."""
    if options.purge and not options.staging:
        raise SystemExit("--purge needs the raw tables to come from --staging")
    presentation.load(
        _open_input_tables(options),
        _open_target_store(options),
        options.as_of,
        rebuild=not options.keep_members,
        strict=options.strict,
        language=options.language,
        purge_raw=options.purge,
        run_id=options.run_id,
    )


def refresh_presentation(options: Namespace) -> None:
    """Apply later extracts and received files to the presentation star."""
    star = _open_target_store(options)
    presentation.refresh(
        _open_input_tables(options),
        star,
        options.as_of,
        language=options.language,
        run_id=options.run_id,
    )


def query(options: Namespace) -> None:
    """Run a named query on a folder of Parquet tables, or a report on a published star."""
    if options.tables and options.period:
        raise SystemExit("--period needs --store")
    if options.tables:
        _deliver(
            all_queries()[options.name](_create_session(options), options.tables),
            options.output,
        )
    elif options.name in stored_queries():
        stored = (
            filter_sales_by_period(_open_store(options), options.period)
            if options.period
            else _open_store(options)
        )
        _deliver(stored_queries()[options.name](stored), options.output)
    else:
        raise SystemExit(
            f"{options.name} needs --tables. A store can answer: {', '.join(stored_queries())}"
        )


def sql(options: Namespace) -> None:
    """Run a SQL statement on the published tables of a store."""
    store = _open_store(options)
    store.create_views()
    _deliver(store.spark.sql(options.statement), options.output)


def register(options: Namespace) -> None:
    """Enter the published tables of a store in a catalog database, now and after every later run."""
    _open_store(options).register(options.database)


def dictionary(options: Namespace) -> None:
    """Register a store, bring the catalog's statistics up to date, and list every column with its counts."""
    store = _open_store(options)
    store.register(options.database)
    names = list(metastore.open_catalog_tables(store.spark, options.database))
    metastore.analyze(store.spark, options.database, names)
    listed = metastore.build_data_dictionary(store.spark, options.database, names)
    _deliver(listed, options.output, shown=listed.count())


def list_queries(options: Namespace) -> None:
    """List the named queries."""
    for name, function in all_queries().items():
        print(f"{name:30} {inspect.getdoc(function).splitlines()[0]}")


def _build_parser() -> ArgumentParser:
    store, source, dated, stamped, restartable, labelled, output = (
        ArgumentParser(add_help=False) for _ in range(7)
    )
    store.add_argument(
        "--store", required=True, help="the folder of the published tables"
    )
    target = ArgumentParser(add_help=False, parents=[store])
    target.add_argument(
        "--register",
        metavar="DATABASE",
        help="keep the tables in this catalog database",
    )
    target.add_argument(
        "--analyze",
        action="store_true",
        help="with --register, keep the statistics current too",
    )
    stamped.add_argument(
        "--loaded-at",
        type=datetime.fromisoformat,
        help="the load time in UTC, instead of the clock",
    )
    origin = source.add_mutually_exclusive_group(required=True)
    origin.add_argument(
        "--tables", help="read the input from a folder of <name>.parquet"
    )
    origin.add_argument("--database", help="read the input from a catalog database")
    origin.add_argument("--staging", help="read the input from a staging store")
    dated.add_argument(
        "--as-of",
        type=_day,
        default=DEFAULT_AS_OF,
        help="the date for all ages, or `today`",
    )
    restartable.add_argument(
        "--run-id", help="give the same id again to resume a stopped run"
    )
    labelled.add_argument(
        "--language",
        choices=MONTH_NAMES,
        default="en",
        help="the language of month names",
    )
    output.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )

    parser = ArgumentParser(
        prog="starmart",
        description="Dimensional ETL and analytics for a chain of stores.",
    )
    commands = parser.add_subparsers(required=True)

    def command(
        run: Callable[[Namespace], int | None], *shared: ArgumentParser
    ) -> ArgumentParser:
        added = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, parents=shared
        )
        added.set_defaults(run=run)
        return added

    loading = command(load_warehouse, target, dated, stamped, restartable)
    loading.add_argument("--files", required=True, help="the folder of the feed files")
    loading.add_argument(
        "--encoding", default="utf-8", help="that of the files, such as windows-1252"
    )
    loading.add_argument(
        "--fact-by",
        choices=_FACT_PARTITIONS,
        help="partition the fact so, whatever its size",
    )
    loading.add_argument(
        "--register-staging",
        metavar="DATABASE",
        help="keep the staged feeds in a database apart",
    )
    command(add_files, target, source, stamped)
    command(update_masters, target, source, dated, stamped)
    command(update_customers, target, source, dated)
    banding = command(reband, target)
    banding.add_argument(
        "--bands",
        required=True,
        help="a file headed sk_faixa_etaria;descricao;idade_min;idade_max",
    )
    summarizing = command(rebuild_mart, store)
    summarizing.add_argument(
        "--marts", required=True, help="the folder of the summary tables"
    )
    summarizing.add_argument("--year", type=int, help="rebuild only this year")
    staging = command(stage, target, source)
    staging.add_argument(
        "--by-order",
        action="store_true",
        help="bucket the transactions, for joins without a shuffle",
    )
    command(restage, target)
    presenting = command(
        load_presentation, target, source, dated, restartable, labelled
    )
    presenting.add_argument(
        "--keep-members",
        action="store_true",
        help="upsert into the published dimensions",
    )
    presenting.add_argument(
        "--purge",
        action="store_true",
        help="empty the --staging tables after publishing",
    )
    for load in (loading, presenting):
        load.add_argument(
            "--strict",
            action="store_true",
            help="publish only if no row has to be quarantined",
        )
    command(refresh_presentation, target, source, dated, restartable, labelled)
    named = command(query, output)
    named.add_argument("name", choices=all_queries(), metavar="name")
    subject = named.add_mutually_exclusive_group(required=True)
    subject.add_argument("--tables", help="the folder of <name>.parquet")
    subject.add_argument("--store", help="the folder of a published star")
    named.add_argument(
        "--period",
        help="a condition on a warehouse's calendar, such as `ano = 2024 AND mes > 6`",
    )
    command(sql, store, output).add_argument("statement")
    command(register, store).add_argument("database")
    command(dictionary, store, output).add_argument("database")
    command(list_queries)
    return parser


def _day(text: str) -> date:
    return date.today() if text == "today" else date.fromisoformat(text)


def _create_session(options: Namespace) -> SparkSession:
    """The session, with its shuffles sized for the folders that the command reads."""
    spark = apply_session_defaults(SparkSession.getActiveSession() or build_session())
    folders = (
        vars(options).get(name) for name in ("files", "tables", "staging", "store")
    )
    tune_shuffle_partitions(spark, *filter(None, folders))
    return spark


def _open_store(options: Namespace) -> TableStore:
    return TableStore(_create_session(options), options.store)


def _open_target_store(options: Namespace) -> TableStore:
    store = _open_store(options)
    if options.register:
        store.register(options.register, analyzed=options.analyze)
    return store


def _open_input_tables(options: Namespace) -> Tables:
    spark = _create_session(options)
    if options.staging:
        return TableStore(spark, options.staging)
    if options.database:
        return open_database(spark, options.database)
    return open_folder(spark, options.tables)


def _deliver(
    result: DataFrame, output: str | None, shown: int = _MAX_DISPLAY_ROWS
) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(shown, truncate=False)
