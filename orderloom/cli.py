"""Cleanse, migrate and report on purchase orders."""

from __future__ import annotations

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom.catalog import all_queries
from orderloom.functions.registry import register_rules
from orderloom.model import LEDGER_TABLES, REPORTING_PERIOD, Period
from orderloom.plans.intake import deliveries
from orderloom.plans.integrity.audit import audit_ledger
from orderloom.plans.integrity.loading import Offer
from orderloom.plans.migration import runner
from orderloom.plans.reports import publishing
from orderloom.plans.upkeep import exports, invoices, upserts, withdrawal
from orderloom.plans.upkeep.feed import load_feed
from orderloom.session import build_session
from orderloom.sources.delivered import read_lines
from orderloom.sources.store import CommitConflict, MissingTable, Store
from orderloom.sources.tables import (
    read_drafts,
    read_ledger,
    read_staging,
    read_table,
    stream_table,
)
from orderloom.streaming import actions, entries, matching, totals

FEED_JOBS = {
    "cleansing": entries.start_cleansing,
    "quality": entries.start_quality,
    "register": entries.start_register,
    "totals": totals.start_totals,
    "matching": matching.start_matching,
}


class Refused(RuntimeError):
    """The input is not fit for what was asked, and nothing was changed."""


HANDLED_ERRORS = (
    Refused,
    runner.MigrationError,
    withdrawal.CannotWithdraw,
    MissingTable,
    CommitConflict,
)


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Read delivered comma-separated files into the target's staging table."""
    target = Store(spark, args.target)
    deliveries.ingest_lines(read_lines(spark, args.files), target)
    _print_row_counts(target, [deliveries.STAGING, deliveries.MALFORMED])


def migrate(spark: SparkSession, args: Namespace) -> None:
    """Migrate a staging table into the target's ledger."""
    target = Store(spark, args.target)
    staging = (
        read_staging(spark, args.data) if args.data else target.read(deliveries.STAGING)
    )
    load_id = args.append or runner.FIRST_LOAD
    if args.fresh_keys and (args.in_stages or not args.append):
        raise Refused("--fresh-keys goes with --append, in one commit")
    if args.in_stages:
        runner.migrate_in_stages(staging, target, load_id, args.strict)
    elif args.append:
        runner.migrate_append(
            staging, target, load_id, args.strict, not args.fresh_keys
        )
    else:
        runner.migrate(staging, target, strict=args.strict)
    for name, stage in runner.get_stage_records(target.snapshot(), load_id).items():
        print(
            f"{name}: {stage.loaded} loaded, {stage.rejected} rejected, {stage.dropped} dropped"
        )


def publish(spark: SparkSession, args: Namespace) -> None:
    """Validate the draft tables and let them replace the target's ledger."""
    offer = Offer.validate(read_drafts(spark, args.data))
    target = Store(spark, args.target)
    if not (offer.without_failures() if args.skip_faulty else offer).publish(target):
        raise Refused(f"Rows that break a constraint: {dict(offer.failed_rows)}")
    _print_row_counts(target, [table.name for table in LEDGER_TABLES])


def report(spark: SparkSession, args: Namespace) -> None:
    """Store the three business reports beside the target's ledger."""
    with Store(spark, args.target).begin() as transaction:
        publishing.write_reports(transaction, Period(args.start, args.end))


def update(spark: SparkSession, args: Namespace) -> None:
    """Apply the order feed and the invoice change log to the target's ledger in one commit."""
    feed = read_table(spark, args.data, "order_feed")
    target = Store(spark, args.target)
    with target.begin() as transaction:
        upserts.upsert_suppliers(transaction, feed)
        upserts.upsert_orders(transaction, feed)
        invoices.merge_changes(
            transaction, read_table(spark, args.data, "invoice_changes")
        )
        if args.purge_orphans:
            invoices.purge_orphans(transaction)
    _print_row_counts(target, [table.name for table in LEDGER_TABLES])


def load(spark: SparkSession, args: Namespace) -> None:
    """Carry the order feed, with its lines and invoices, into the target's ledger."""
    target = Store(spark, args.target)
    load_feed(read_table(spark, args.data, "order_feed"), target, args.load_id)
    _print_row_counts(target, [table.name for table in LEDGER_TABLES])


def withdraw(spark: SparkSession, args: Namespace) -> None:
    """Delete the rows that the newest migration added to the target's ledger."""
    target = Store(spark, args.target)
    withdrawal.withdraw(target, args.load_id)
    _print_row_counts(
        target, list(runner.get_stage_records(target.snapshot(), args.load_id))
    )


def audit(spark: SparkSession, args: Namespace) -> None:
    """List the rows of the target's ledger that break a constraint; fail if there are any."""
    findings = audit_ledger(Store(spark, args.target).snapshot().ledger())
    violations = findings.filter("violation_count > 0")
    _write_or_show(violations, args.output)
    if count := violations.count():
        raise Refused(f"The ledger has {count} violations")


def export(spark: SparkSession, args: Namespace) -> None:
    """Write the target's orders in one folder per month, or replace the months of a period."""
    target = Store(spark, args.target)
    period = Period(*args.period) if args.period else None
    exports.export_by_month(
        target.snapshot().ledger().orders, target, args.number, period
    )
    _print_row_counts(target, [exports.EXPORT_TABLE])


def stream(spark: SparkSession, args: Namespace) -> None:
    """Start or resume a streaming job."""
    target = Store(spark, args.target)
    if args.job in FEED_JOBS:
        feed = stream_table(spark, args.data, "order_feed")
        running = FEED_JOBS[args.job](feed, target, args.interval)
    else:
        changes = stream_table(spark, args.data, "invoice_changes")
        ledger = read_ledger(spark, args.data)
        running = actions.start_actions_stream(changes, ledger, target, args.interval)
    running.awaitTermination()


def compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite tables that have grown in many small steps."""
    with Store(spark, args.target).begin() as transaction:
        for name in args.tables:
            transaction.compact(name)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL over the target's tables, with the report views and the rules available by name."""
    stored = Store(spark, args.target).snapshot()
    register_rules(spark)
    for name in stored.names:
        stored.read(name).createOrReplaceTempView(name)
    # A view takes the place of a stored report of its name.
    if all(table.name in stored for table in LEDGER_TABLES):
        publishing.publish_views(stored.ledger())
        publishing.register_invoice_action(stored.ledger())
    _write_or_show(spark.sql(args.statement), args.output)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run one of the ready-made queries on a data folder."""
    _write_or_show(all_queries()[args.name](spark, args.data), args.output)


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=60)


def _print_row_counts(target: Store, names: Sequence[str]) -> None:
    for name, size in target.snapshot().sizes(names).items():
        print(f"{name}: {size} rows")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="orderloom", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the ready-made queries.")
    folders = {
        "--data": {
            "required": True,
            "help": "folder with one <table>.parquet per input table",
        },
        "--target": {"required": True, "help": "folder of the store"},
        "--output": {
            "help": "new folder for the result as Parquet; by default it is previewed"
        },
    }

    def command(
        run: Callable[[SparkSession, Namespace], None], *options: str
    ) -> ArgumentParser:
        added = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        for option in options:
            added.add_argument(option, **folders[option])
        return added

    command(ingest, "--target").add_argument(
        "files", help="a file, a folder or a pattern"
    )

    options = command(migrate, "--target")
    options.add_argument(
        "--data", help="folder with the staging table; by default the target's"
    )
    options.add_argument(
        "--append", metavar="LOAD_ID", help="add to the ledger, once per id"
    )
    options.add_argument(
        "--in-stages", action="store_true", help="commit each stage; resumable"
    )
    options.add_argument(
        "--strict", action="store_true", help="stop at the first faulty stage"
    )
    options.add_argument(
        "--fresh-keys", action="store_true", help="reuse no deleted row's key"
    )

    options = command(publish, "--data", "--target")
    options.add_argument(
        "--skip-faulty", action="store_true", help="publish the rows that pass"
    )

    options = command(report, "--target")
    options.add_argument(
        "--start", type=date.fromisoformat, default=REPORTING_PERIOD.start
    )
    options.add_argument("--end", type=date.fromisoformat, default=REPORTING_PERIOD.end)

    options = command(update, "--data", "--target")
    options.add_argument(
        "--purge-orphans", action="store_true", help="drop invoices with no line"
    )

    options = command(export, "--target")
    options.add_argument(
        "number", type=int, help="the export number to stamp on the rows"
    )
    options.add_argument(
        "--period", nargs=2, type=date.fromisoformat, metavar=("START", "END")
    )

    options = command(stream, "--data", "--target")
    options.add_argument("job", choices=[*FEED_JOBS, "actions"])
    options.add_argument(
        "--interval", help="such as '1 minute'; by default, stop when caught up"
    )

    command(load, "--data", "--target").add_argument(
        "load_id", help="loaded once per id"
    )
    command(withdraw, "--target").add_argument("load_id")
    command(audit, "--target", "--output")
    command(compact, "--target").add_argument("tables", nargs="+")
    command(sql, "--target", "--output").add_argument("statement")
    command(query, "--data", "--output").add_argument(
        "name", choices=all_queries(), metavar="name"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(arguments)
    if args.command == "list":
        for name, listed in all_queries().items():
            print(f"{name:32}{listed.__doc__.splitlines()[0]}")
        return 0
    try:
        args.run(build_session(), args)
    except HANDLED_ERRORS as refusal:
        print(refusal, file=sys.stderr)
        return 1
    return 0
