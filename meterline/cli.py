"""Command-line interface. Run `python -m meterline COMMAND`, or pass the same arguments through spark-submit."""

import argparse
import inspect
import os
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from meterline.filesystem import StoragePath
from meterline.functions.arithmetic import totals
from meterline.functions.pricing import PriceList
from meterline.metrics.examples import example_facts
from meterline.metrics.filters import View
from meterline.models.language import ChatEndpoint
from meterline.plans import etl, questions, spend_load
from meterline.plans.backfill import backfill_from_container, backfill_requests
from meterline.plans.bill import LogSources, publish_bill
from meterline.plans.dashboard import publish_dashboard
from meterline.plans.finetune_export import export_conversations
from meterline.plans.lake import Lake
from meterline.plans.lake_repair import reconcile, repair_tables
from meterline.plans.reprice import reprice_requests
from meterline.plans.request_history import changes_by_date
from meterline.plans.request_load import ContainerLoader, merge_documents
from meterline.plans.request_repair import find_integrity_issues, repair_requests
from meterline.plans.request_store import RequestStore
from meterline.plans.reveal import save_pseudonyms
from meterline.plans.shared_conversations import SharedConversations
from meterline.plans.tool_report import publish_tool_report
from meterline.plans.view_questions import DEFAULT_QUESTION, ask_about_each_view
from meterline.privacy.pseudonyms import UserMap, reveal_user_spend, open_user_map
from meterline.queries.catalogue import QUERIES
from meterline.scratch import materialize, scratch_scope
from meterline.session import build_session
from meterline.sources.folders import Container
from meterline.sources.line_sources import FileLineSource, LineSource, TableLineSource
from meterline.sources.spend_lines import parse_spend_log_lines
from meterline.sources.spend_logs import requests_from_spend_logs
from meterline.sources.tables import SCHEMAS, read_table, stream_table
from meterline.streaming import spend
from meterline.streaming.etl import (
    start_file_ingestion,
    start_line_ingestion,
    start_notification_ingestion,
)
from meterline.streaming.requests import (
    REFRESH_INTERVAL,
    start_container_refresh,
    start_request_refresh,
)
from meterline.streaming.runner import await_all

Parser = argparse.ArgumentParser

TABLES_HELP = "folder of input tables, each as <name>.parquet"
API_KEY_ENV_VAR = "METERLINE_API_KEY"
MAX_DISPLAY_ROWS = 50
PRICE_FIELDS = [field.name for field in fields(PriceList)]
STREAMING_TABLES = [*spend.REQUEST_TABLES, spend.FailureRate.name]


class CommandContext:
    """The Spark session and parsed options for a command, with accessors for its configured inputs."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options

    def request_store(self) -> RequestStore:
        return RequestStore(self.spark, self.options.output, self.known_users())

    def model(self) -> ChatEndpoint | None:
        endpoint = self.options.endpoint
        return endpoint and ChatEndpoint(
            *endpoint, api_key=os.environ.get(API_KEY_ENV_VAR)
        )

    def line_source(self) -> LineSource:
        if self.options.container:
            return FileLineSource(Container(self.spark, self.options.container))
        return TableLineSource(self.spark, self.options.tables)

    def spend_lines(self) -> DataFrame:
        if self.options.container:
            return Container(self.spark, self.options.container).lines_below("")
        return read_table(self.spark, self.options.tables, "spend_lines")

    def spend_logs(self) -> DataFrame:
        if self.options.container:
            return materialize(parse_spend_log_lines(self.spend_lines()))
        return read_table(self.spark, self.options.tables, "spend_logs")

    def known_users(self) -> DataFrame | None:
        path = self.options.user_map
        return (
            self.spark.read.schema(SCHEMAS["user_map"]).parquet(path) if path else None
        )

    def lake(self) -> Lake:
        return Lake(self.spark, self.options.output)

    def view(self) -> View:
        options = self.options
        return View(
            options.date_from,
            options.date_to,
            options.users,
            options.models,
            options.statuses,
        )

    def user_map(self) -> UserMap:
        return open_user_map(self.spark, self.options.output, self.known_users())

    def labelled_view(self) -> DataFrame:
        return questions.labelled_view(
            requests_from_spend_logs(self.spend_logs()), self.user_map(), self.view()
        )

    def time(self) -> datetime:
        return self.options.run_time or datetime.now(UTC)


def _load_requests(run: CommandContext) -> None:
    """Load per-call JSON documents into the pseudonymised request table."""
    if run.options.container:
        ContainerLoader(
            Container(run.spark, run.options.container), run.request_store()
        ).run()
    else:
        merge_documents(
            run.request_store(),
            [read_table(run.spark, run.options.tables, "request_logs")],
            "load",
        )


def _refresh_requests(run: CommandContext) -> None:
    """Stream new documents into the pseudonymised request table."""
    options, store = run.options, run.request_store()
    if options.container:
        await_all(
            start_container_refresh(
                Container(run.spark, options.container), store, options.every
            )
        )
    else:
        await_all(
            start_request_refresh(
                stream_table(run.spark, options.tables, "request_logs"),
                store,
                options.every,
            )
        )


def _publish_dashboard(run: CommandContext) -> DataFrame:
    """Publish every dashboard panel for a view of the request table, loading it first if an input is given."""
    if run.options.tables or run.options.container:
        _load_requests(run)
    requests = RequestStore(run.spark, run.options.output).table.read()
    report = publish_dashboard(requests, run.options.reports, run.view())
    print(report.folder)
    return report.headlines


def _reveal_identities(run: CommandContext) -> DataFrame:
    """Show the real identities of the top spenders, and optionally save a request table's full pseudonym mapping."""
    store = RequestStore(run.spark, run.options.output)
    if run.options.save:
        save_pseudonyms(store, run.options.save)
    return reveal_user_spend(store.table.read(), store.users.read()).orderBy(
        "spend", ascending=False
    )


def _load_spend(run: CommandContext) -> None:
    """Load the flat spend logs into the request table and its usage cube."""
    requests = spend_load.load_spend_logs(run.spend_logs(), run.options.output)
    spend_load.publish_usage_cube(requests, run.options.output)


def _load_export(run: CommandContext) -> None:
    """Load the JSONL lines of a spend-log export into the request table."""
    spend_load.load_spend_lines(run.spend_lines(), run.options.output)


def _backfill(run: CommandContext) -> DataFrame:
    """Merge the JSONL lines of a spend-log export into the pseudonymised request table, keeping all its labels."""
    if run.options.container:
        merged = backfill_from_container(
            Container(run.spark, run.options.container), run.request_store()
        )
    else:
        merged = backfill_requests(
            run.spend_lines(), run.options.output, run.known_users()
        )
    return merged.groupBy("change").count()


def _show_changes(run: CommandContext) -> DataFrame | None:
    """Show the requests inserted, updated or deleted per date by each load, backfill and refresh."""
    changes = changes_by_date(
        RequestStore(run.spark, run.options.output), run.options.after
    )
    return _save_or_show(run, changes.orderBy(desc("change_number"), "date"))


def _verify_requests(run: CommandContext) -> None:
    """Validate a request table against its labels and versions, and fail on any inconsistency."""
    findings = find_integrity_issues(_require_store(run))
    _save_or_show(run, findings)
    _fail_on_label_findings(findings)


def _repair_requests(run: CommandContext) -> None:
    """Repair missing, duplicate and stale rows in a request table from the logs, and fail if any issues remain."""
    spark, options = run.spark, run.options
    logs = Container(spark, options.container) if options.container else None
    export = Container(spark, options.export) if options.export else None
    if options.tables:
        logs = read_table(spark, options.tables, "request_logs")
        if (
            not export
            and StoragePath(spark, f"{options.tables}/spend_lines.parquet").exists()
        ):
            export = run.spend_lines()
    _fail_on_label_findings(
        repair_requests(_require_store(run), logs, export).filter(~col("repaired"))
    )


def _reprice(run: CommandContext) -> DataFrame:
    """Apply new list prices to all existing rows of a request table and to future merges."""
    store = _require_store(run)
    price_overrides = {
        name: price
        for name in PRICE_FIELDS
        if (price := getattr(run.options, name)) is not None
    }
    report = reprice_requests(store, replace(store.price_list(), **price_overrides))
    return report.groupBy("model").agg(*totals(*report.columns[2:])).orderBy("model")


def _require_store(run: CommandContext) -> RequestStore:
    store = RequestStore(run.spark, run.options.output)
    if not store.exists():
        raise SystemExit(f"{run.options.output} holds no request table.")
    return store


def _fail_on_label_findings(findings: DataFrame) -> None:
    if (
        counts := findings.groupBy("kind", "problem")
        .agg(F.count("*"), F.min("label"))
        .collect()
    ):
        lines = (
            f"{kind} labels {problem}: {count}, such as {label}"
            for kind, problem, count, label in sorted(counts)
        )
        raise SystemExit("\n".join(lines))


def _write_bill(run: CommandContext) -> None:
    """Write the bill by month, team, user label and model, deduplicating calls across all four logs."""
    sources = LogSources(
        *[
            read_table(run.spark, run.options.tables, name)
            for name in LogSources._fields
        ]
    )
    publish_bill(sources, run.options.output, run.known_users())


def _anonymize_spend(run: CommandContext) -> None:
    """Write pseudonymised requests from the flat spend logs."""
    spend_load.merge_pseudonymised_requests(
        requests_from_spend_logs(run.spend_logs()),
        run.options.output,
        run.known_users(),
    )


def _stream_spend(run: CommandContext) -> None:
    """Stream spend-log entries into the selected tables."""
    logs = stream_table(run.spark, run.options.tables, "spend_logs")
    options, queries = run.options, []
    if request_tables := [
        name for name in options.keep if name in spend.REQUEST_TABLES
    ]:
        queries.append(
            spend.start_request_tables_stream(
                logs, options.output, request_tables, options.every
            )
        )
    if spend.FailureRate.name in options.keep:
        queries.append(
            spend.FailureRate(run.spark, options.output).start(logs, options.every)
        )
    await_all(*queries)


def _write_summary(run: CommandContext) -> None:
    """Write the pseudonymised usage summary of a view as JSON."""
    questions.write_summary(questions.summarise(run.labelled_view()), run.options.save)


def _ask(run: CommandContext) -> DataFrame | None:
    """Answer questions about a view, using a language model if an endpoint is given."""
    prompts = run.options.question or list(questions.ANSWER_TEMPLATES)
    return _save_or_show(
        run,
        questions.answer_questions(run.labelled_view(), prompts, run.model()).orderBy(
            "position"
        ),
    )


def _ask_per_entity(run: CommandContext) -> DataFrame:
    """Ask a language model one question about every user and every model, and save all answers and errors."""
    answers = ask_about_each_view(
        run.labelled_view(), run.model(), run.options.save, run.options.question
    )
    return answers.groupBy("scope", "status").count()


def _write_insights(run: CommandContext) -> None:
    """Save a view's top spender, best-value model, spikes, cache trend, busiest weekday and most efficient user."""
    example_facts(run.labelled_view()).write.parquet(run.options.save)


def _etl(run: CommandContext) -> DataFrame:
    """Build the five conversation tables from all JSONL lines."""
    return etl.load_source(run.line_source(), run.lake(), run.time())


def _catch_up(run: CommandContext) -> None:
    """Run the daily incremental load: ingest new files and those the watermark skipped, and reprocess changed ones."""
    for report in etl.daily_run(run.line_source(), run.lake(), run.time()):
        report.orderBy("date").show(report.count(), truncate=False)


def _stream_conversations(run: CommandContext) -> None:
    """Keep the five conversation tables current as files, lines or notifications arrive."""
    spark, options = run.spark, run.options
    ingestion_args = (run.lake(), options.run_time, options.every)
    if options.notifications:
        events_dir, container_name = options.notifications
        events = stream_table(spark, events_dir, "blob_events")
        query = start_notification_ingestion(
            events, container_name, run.line_source(), *ingestion_args
        )
    elif options.container:
        query = start_file_ingestion(
            Container(spark, options.container), *ingestion_args
        )
    else:
        query = start_line_ingestion(
            stream_table(spark, options.tables, "call_lines"), *ingestion_args
        )
    await_all(query)


def _show_status(run: CommandContext) -> DataFrame:
    """Show the watermark and any pending or skipped files."""
    return etl.ingest_status(run.line_source().listing(), run.lake().watermark.read())


def _verify_tables(run: CommandContext) -> None:
    """Check the conversation tables against each other, and fail if they disagree."""
    _fail_on_inconsistent_dates(
        reconcile(_require_lake(run), run.options.dates).dropna(subset="problem")
    )


def _repair_tables(run: CommandContext) -> None:
    """Rebuild the dates on which the conversation tables disagree, and fail if the raw files of one are gone."""
    problems = repair_tables(
        run.line_source(), _require_lake(run), run.time(), run.options.dates
    )
    _fail_on_inconsistent_dates(problems.filter(~col("repaired")))


def _require_lake(run: CommandContext) -> Lake:
    if not run.lake().log.keeps("conversations"):
        raise SystemExit(f"{run.options.output} holds no conversation tables.")
    return run.lake()


def _fail_on_inconsistent_dates(problems: DataFrame) -> None:
    text = "{date} {table_name} {problem}: {stored_rows} rows, {expected_rows} expected"
    if lines := sorted(text.format(**row.asDict()) for row in problems.collect()):
        raise SystemExit("\n".join(lines))


def _publish_tool_report(run: CommandContext) -> None:
    """Publish the use of tools, MCP servers, skills and agents from the stored conversation tables."""
    print(
        publish_tool_report(
            run.lake(), run.options.reports, run.options.date_from, run.options.date_to
        )
    )


def _publish(run: CommandContext) -> None:
    """Publish the five stored conversation tables under pseudonyms."""
    SharedConversations(run.spark, run.options.save).publish(
        run.lake(), run.known_users(), run.options.dates
    )


def _show_history(run: CommandContext) -> DataFrame:
    """Show which jobs have last changed the request table, the labels or the conversation tables of a folder."""
    changes = (
        RequestStore(run.spark, run.options.output)
        .log.history()
        .union(run.lake().log.history())
    )
    return changes.orderBy(desc("committed_at"))


def _export(run: CommandContext) -> None:
    """Export pseudonymised conversations as chat JSONL."""
    export_conversations(
        run.line_source().lines(), run.options.save, run.user_map(), run.time()
    )


def _query(run: CommandContext) -> DataFrame | None:
    """Run a predefined query, and show its first rows or save the full result."""
    return _save_or_show(run, QUERIES[run.options.name](run.spark, run.options.tables))


def _save_or_show(run: CommandContext, result: DataFrame) -> DataFrame | None:
    if not run.options.save:
        return result
    result.write.parquet(run.options.save)
    return None


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _add_tables_option(parser: Parser) -> None:
    parser.add_argument("--tables", required=True, help=TABLES_HELP)


def _add_input_options(parser: Parser, required: bool = True) -> None:
    input_group = parser.add_mutually_exclusive_group(required=required)
    input_group.add_argument("--tables", help=TABLES_HELP)
    input_group.add_argument(
        "--container",
        help="root of the log files, with logs/, raw/ or an export below it",
    )


def _add_output_option(parser: Parser) -> None:
    parser.add_argument(
        "--output", required=True, help="folder of the job's tables and state"
    )


def _add_labelling_options(parser: Parser, needs_input: bool = True) -> None:
    _add_input_options(parser, needs_input)
    _add_output_option(parser)
    _add_user_map_option(parser)


def _add_endpoint_option(parser: Parser, required: bool = False) -> None:
    text = f"chat completions; key from ${API_KEY_ENV_VAR}"
    parser.add_argument(
        "--endpoint", nargs=2, metavar=("URL", "MODEL"), required=required, help=text
    )


def _add_user_map_option(parser: Parser) -> None:
    parser.add_argument(
        "--user-map", help="Parquet table of user labels that were given elsewhere"
    )


def _add_lake_options(parser: Parser) -> None:
    _add_input_options(parser)
    _add_output_option(parser)
    _add_run_time_option(parser)


def _add_run_time_option(parser: Parser) -> None:
    parser.add_argument(
        "--run-time",
        type=_parse_timestamp,
        help="time of the run, in ISO 8601 (default: now)",
    )


def _add_save_option(parser: Parser) -> None:
    parser.add_argument(
        "--save",
        required=True,
        help="new folder for the result, which holds no raw ids",
    )


def _add_reports_option(parser: Parser) -> None:
    parser.add_argument(
        "--reports", required=True, help="folder that gets a subfolder per report"
    )


def _add_date_options(parser: Parser, note: str = "") -> None:
    parser.add_argument(
        "--from", dest="date_from", type=date.fromisoformat, help=f"first date{note}"
    )
    parser.add_argument(
        "--to", dest="date_to", type=date.fromisoformat, help=f"last date{note}"
    )


def _add_view_options(parser: Parser) -> None:
    _add_date_options(parser, "; the range applies only if both ends are given")
    for name, description in (
        ("users", "user labels"),
        ("models", "model labels"),
        ("statuses", "statuses"),
    ):
        parser.add_argument(
            f"--{name}", nargs="+", default=(), help=f"keep only these {description}"
        )


def _add_stream_options(parser: Parser) -> None:
    parser.add_argument(
        "--every",
        default=REFRESH_INTERVAL,
        help="trigger interval (default: %(default)s)",
    )
    parser.add_argument(
        "--once",
        dest="every",
        action="store_const",
        const=None,
        help="stop when caught up",
    )


def build_parser() -> Parser:
    parser = Parser(
        prog="meterline", description="Analytics for the logs of an LLM API proxy."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable, *option_groups: Callable[[Parser], None]
    ) -> Parser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    add_command("load-requests", _load_requests, _add_labelling_options)
    add_command(
        "refresh-requests",
        _refresh_requests,
        _add_labelling_options,
        _add_stream_options,
    )
    add_command(
        "dashboard",
        _publish_dashboard,
        partial(_add_labelling_options, needs_input=False),
        _add_view_options,
        _add_reports_option,
    )
    reveal_parser = add_command("reveal", _reveal_identities, _add_output_option)
    reveal_parser.add_argument(
        "--save",
        help="new folder for all labels with their raw ids; limit who can read it",
    )
    add_command("history", _show_history, _add_output_option)
    changes_parser = add_command("changes", _show_changes, _add_output_option)
    changes_parser.add_argument(
        "--after",
        type=int,
        default=0,
        metavar="NUMBER",
        help="only changes after this one",
    )
    changes_parser.add_argument("--save", help="new folder for all rows as Parquet")
    add_command("verify", _verify_requests, _add_output_option).add_argument(
        "--save", help="new folder for all findings as Parquet"
    )
    repair_parser = add_command(
        "repair",
        _repair_requests,
        partial(_add_input_options, required=False),
        _add_output_option,
    )
    repair_parser.add_argument(
        "--export", help="root of the JSONL files that were backfilled"
    )
    reprice_parser = add_command("reprice", _reprice, _add_output_option)
    for name in PRICE_FIELDS:
        reprice_parser.add_argument(
            f"--{name.replace('_', '-')}",
            type=float,
            metavar="USD",
            help="per million tokens",
        )

    add_command("load-spend", _load_spend, _add_input_options, _add_output_option)
    add_command("load-export", _load_export, _add_input_options, _add_output_option)
    add_command("backfill", _backfill, _add_labelling_options)
    add_command(
        "bill",
        _write_bill,
        _add_tables_option,
        _add_output_option,
        _add_user_map_option,
    )
    add_command("anonymize-spend", _anonymize_spend, _add_labelling_options)
    follow_spend_parser = add_command(
        "follow-spend",
        _stream_spend,
        _add_tables_option,
        _add_output_option,
        _add_stream_options,
    )
    follow_spend_parser.add_argument(
        "--keep", nargs="+", choices=STREAMING_TABLES, default=STREAMING_TABLES
    )
    add_command(
        "summary",
        _write_summary,
        _add_labelling_options,
        _add_view_options,
        _add_save_option,
    )
    add_command(
        "facts",
        _write_insights,
        _add_labelling_options,
        _add_view_options,
        _add_save_option,
    )
    ask_parser = add_command(
        "ask", _ask, _add_labelling_options, _add_view_options, _add_endpoint_option
    )
    ask_parser.add_argument(
        "--question",
        action="append",
        help="may be repeated (default: the stock questions)",
    )
    ask_parser.add_argument("--save", help="new folder for all answers as Parquet")
    add_required_endpoint = partial(_add_endpoint_option, required=True)
    ask_each_parser = add_command(
        "ask-each",
        _ask_per_entity,
        _add_labelling_options,
        _add_view_options,
        _add_save_option,
        add_required_endpoint,
    )
    ask_each_parser.add_argument(
        "--question", default=DEFAULT_QUESTION, help="default: %(default)s"
    )

    add_command("etl", _etl, _add_lake_options)
    add_command("catch-up", _catch_up, _add_lake_options)
    follow_parser = add_command(
        "follow", _stream_conversations, _add_lake_options, _add_stream_options
    )
    follow_parser.add_argument(
        "--notifications",
        nargs=2,
        metavar=("DIR", "NAME"),
        help="folder of blob_events.parquet, and container name",
    )
    add_command("status", _show_status, _add_input_options, _add_output_option)
    for maintenance_parser in (
        add_command("verify-tables", _verify_tables, _add_output_option),
        add_command("repair-tables", _repair_tables, _add_lake_options),
    ):
        maintenance_parser.add_argument(
            "--dates",
            nargs="+",
            help="check only these dates, as YYYY-MM-DD (default: all)",
        )
    add_command(
        "tool-report",
        _publish_tool_report,
        _add_output_option,
        _add_date_options,
        _add_reports_option,
    )
    publish_parser = add_command(
        "publish", _publish, _add_output_option, _add_user_map_option
    )
    publish_parser.add_argument(
        "--save",
        required=True,
        help="folder of the published tables and their restricted maps",
    )
    publish_parser.add_argument(
        "--dates",
        nargs="+",
        help="publish only these dates, as YYYY-MM-DD (default: all)",
    )
    add_command(
        "export",
        _export,
        _add_labelling_options,
        _add_run_time_option,
        _add_save_option,
    )

    query_parser = add_command("query", _query, _add_tables_option)
    query_parser.add_argument("name", choices=QUERIES, metavar="NAME")
    query_parser.add_argument("--save", help="new folder for the result as Parquet")
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}: {inspect.getdoc(query_fn)}" for name, query_fn in QUERIES.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    with scratch_scope():
        result = options.action(
            CommandContext(SparkSession.getActiveSession() or build_session(), options)
        )
        if result is not None:
            result.show(MAX_DISPLAY_ROWS, truncate=False)
