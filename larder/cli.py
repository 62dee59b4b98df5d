"""Load, inspect and maintain a food-delivery warehouse."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame

from larder.quality import checks, reconcile
from larder.quality import queries as quality
from larder.reports import customers, payouts, sales
from larder.session import build_session
from larder.sources.tables import Sources
from larder.streaming import continuous
from larder.streaming.live import LIVE_TABLES
from larder.streaming.runner import LOAD_CYCLE, source_streams
from larder.warehouse import jobs, status
from larder.warehouse.backfill import restate
from larder.warehouse.connections import connect_sources
from larder.warehouse.settings import Settings
from larder.warehouse.star import StoredStarSchema
from larder.warehouse.store import Warehouse
from larder.warehouse.takeover import import_warehouse

REPORTS = {
    "courier-pay": payouts.compute_courier_order_pay,
    "double-pay": payouts.compute_courier_double_pay,
    "statements": payouts.build_restaurant_monthly_statement,
    "margin": payouts.compute_monthly_platform_margin,
    "wide-sales": sales.build_wide_sales,
    "top-products": sales.get_monthly_top_products,
    "price-mismatches": sales.find_price_version_mismatches,
    "bonus-ranks": customers.assign_bonus_ranks,
    "bonus-balances": customers.compute_bonus_balance_history,
    "retention": customers.compute_user_cohort_retention,
    "held-payouts": checks.find_rejected_mart_rows,
    "order-outcomes": reconcile.trace_orders_to_settlement,
}
SOURCE_CHECKS = {
    "orders": quality.check_order_rows,
    "deliveries": quality.check_delivery_rows,
    "master-data": quality.check_rows,
    "unique-keys": quality.check_unique,
    "foreign-keys": quality.check_foreign_keys,
    "bonus-lines": quality.reconcile_bonus_lines,
    "order-deliveries": quality.reconcile_order_deliveries,
    "order-groups": quality.delivery_order_groups,
    "order-edits": quality.detect_changes,
    "payload-fields": quality.profile_payload_fields,
    "delivery-lag": quality.delivery_cursor_lag,
    "hot-keys": quality.approx_hot_keys,
}
STATUS_VIEWS = {
    "sizes": status.table_sizes,
    "cursors": Warehouse.cursors,
    "held": status.held_rows,
    "waiting": lambda warehouse: status.pending_order_ages(warehouse, datetime.now()),
    "facts": status.fact_totals,
    "payables": status.payables,
}


def _build_settings(args: Namespace) -> Settings:
    return Settings(
        strict=args.strict,
        batch_cap=args.batch_cap,
        lookback=(
            None if args.lookback_days is None else timedelta(days=args.lookback_days)
        ),
        full_refresh=args.full_refresh,
        compact_after=args.compact_after,
    )


def _warehouse(args: Namespace) -> Warehouse:
    return Warehouse(build_session(), args.warehouse)


def _raise_missing_source(name: str) -> DataFrame:
    raise ValueError(
        f"Neither --sources nor --connections says where {name} comes from"
    )


def _run_load(args: Namespace) -> None:
    warehouse = _warehouse(args)
    settings = _build_settings(args)
    sources = (
        Sources.from_folder(warehouse.spark, args.sources)
        if args.sources
        else Sources(_raise_missing_source)
    )
    if args.connections:
        sources = connect_sources(
            sources, warehouse, json.loads(args.connections.read_text()), args.as_of
        )
    jobs.run_loads(warehouse, jobs.GROUPS[args.group], sources, settings)


def _run_stream(args: Namespace) -> None:
    warehouse = _warehouse(args)
    settings = _build_settings(args)
    streams = source_streams(warehouse.spark, args.sources)
    continuous.catch_up(warehouse, streams, settings)
    if not args.once:
        warehouse.spark.streams.resetTerminated()
        with continuous.running(
            warehouse, streams, timedelta(minutes=args.cycle_minutes), settings
        ):
            warehouse.spark.streams.awaitAnyTermination()


def _run_restate(args: Namespace) -> None:
    restate(_warehouse(args), args.start, args.end)


def _run_import(args: Namespace) -> None:
    import_warehouse(args.old, _warehouse(args))


def _show_status(args: Namespace) -> None:
    view = STATUS_VIEWS[args.view](_warehouse(args))
    view.orderBy(*view.columns).show(args.rows, truncate=False)


def _run_report(args: Namespace) -> None:
    REPORTS[args.name](StoredStarSchema(_warehouse(args))).write.parquet(args.output)


def _run_check(args: Namespace) -> None:
    SOURCE_CHECKS[args.name](build_session(), args.sources).write.parquet(args.output)


def _run_compact(args: Namespace) -> None:
    jobs.compact(_warehouse(args), jobs.get_all_tables() + LIVE_TABLES)


def _list_unused_folders(args: Namespace) -> None:
    warehouse = _warehouse(args)
    for table in jobs.get_all_tables() + LIVE_TABLES:
        for folder in warehouse.open(table).unused_folders():
            print(folder)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="larder", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, summary: str, needs_warehouse: bool = True
    ) -> ArgumentParser:
        sub = subparsers.add_parser(name, help=summary, description=summary)
        if needs_warehouse:
            sub.add_argument(
                "--warehouse", required=True, help="the warehouse's root folder"
            )
        sub.set_defaults(action=handler)
        return sub

    load_cmd = add_command("load", _run_load, "run a group of loads once")
    load_cmd.add_argument("group", choices=jobs.GROUPS)
    load_cmd.add_argument(
        "--sources", help="folder with a <table>.parquet for each source table"
    )
    load_cmd.add_argument(
        "--connections", type=Path, help="JSON file naming the systems to read directly"
    )
    load_cmd.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="time to stamp a poll with",
    )
    load_cmd.add_argument(
        "--batch-cap", type=int, help="most rows to stage per id or time cursor"
    )
    load_cmd.add_argument(
        "--full-refresh",
        action="store_true",
        help="recompute the marts for all periods",
    )

    stream_cmd = add_command(
        "stream", _run_stream, "keep the warehouse current as source files arrive"
    )
    stream_cmd.add_argument(
        "--sources",
        required=True,
        help="folder with a <table>.parquet folder for each table",
    )
    stream_cmd.add_argument(
        "--cycle-minutes", type=float, default=LOAD_CYCLE / timedelta(minutes=1)
    )
    stream_cmd.add_argument(
        "--once", action="store_true", help="stop when the backlog is drained"
    )
    stream_cmd.set_defaults(batch_cap=None, full_refresh=False)

    for sub in (load_cmd, stream_cmd):
        sub.add_argument(
            "--strict",
            action="store_true",
            help="fail on an invalid row instead of quarantining it",
        )
        sub.add_argument(
            "--lookback-days",
            type=float,
            help="skip delivery records that come later than this",
        )
        sub.add_argument(
            "--compact-after",
            type=int,
            help="compact a table once it has more batches than this",
        )

    restate_cmd = add_command(
        "restate",
        _run_restate,
        "rebuild a period's headers, facts and marts from current staging",
    )
    restate_cmd.add_argument(
        "--start", required=True, type=date.fromisoformat, help="the period's first day"
    )
    restate_cmd.add_argument(
        "--end", required=True, type=date.fromisoformat, help="the day after its last"
    )

    import_cmd = add_command(
        "import", _run_import, "take over a warehouse that is linked by serial ids"
    )
    import_cmd.add_argument(
        "--old",
        required=True,
        help="folder with a Parquet table for each dimension and fact",
    )

    status_cmd = add_command(
        "status", _show_status, "show sizes, cursors, held rows or control totals"
    )
    status_cmd.add_argument("view", choices=STATUS_VIEWS)
    status_cmd.add_argument("--rows", type=int, default=200, help="most rows to print")

    report_cmd = add_command("report", _run_report, "write a report as Parquet")
    report_cmd.add_argument("name", choices=REPORTS)

    check_cmd = add_command(
        "check",
        _run_check,
        "write what a check of the sources finds as Parquet",
        needs_warehouse=False,
    )
    check_cmd.add_argument("name", choices=SOURCE_CHECKS)
    check_cmd.add_argument(
        "--sources",
        required=True,
        help="folder with a <table>.parquet for each source table",
    )

    for sub in (report_cmd, check_cmd):
        sub.add_argument(
            "--output", required=True, help="a folder that does not exist yet"
        )

    add_command("compact", _run_compact, "rewrite each table as one batch")
    add_command(
        "unused",
        _list_unused_folders,
        "list the batch folders that no table needs any more",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("larder").setLevel(logging.INFO)
    args.action(args)
