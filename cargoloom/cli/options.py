"""Argument parsing for the CLI commands."""

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable

from cargoloom.cli import commands
from cargoloom.plans.catalog import plans
from cargoloom.sources.topics import BATCH_LIMIT, DEFAULT_TOPIC
from cargoloom.streaming.ingest import MESSAGE_TABLES


def build_parser() -> ArgumentParser:
    """Build the argument parser. The parsed namespace holds the selected handler in `command`."""
    parser = ArgumentParser(
        prog="cargoloom", description="Shipment analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable[[Namespace], None], *option_groups: Callable
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for add_group in option_groups:
            add_group(subparser)
        return subparser

    add_command(
        "check-headers",
        commands.check_headers,
        _add_export_args,
        _add_save_args,
        _add_session_args,
    )
    add_command(
        "load-orders",
        commands.load_orders,
        _add_export_args,
        _warehouse,
        _add_session_args,
    )
    publish = add_command(
        "publish",
        commands.publish,
        _add_export_args,
        _topic,
        _warehouse,
        _add_session_args,
    )
    publish.add_argument(
        "--watch",
        type=float,
        metavar="SECONDS",
        help="keep looking for new files this often",
    )
    add_command(
        "resend-orders", commands.resend_orders, _topic, _warehouse, _add_session_args
    )
    add_command("republish", commands.republish, _topic, _warehouse, _add_session_args)

    ingest = add_command(
        "ingest",
        commands.ingest_topic,
        _topic,
        _warehouse,
        _add_stream_args,
        _add_session_args,
    )
    ingest.add_argument(
        "--mongo-database",
        metavar="NAME",
        help="copy the four collections to this MongoDB database",
    )

    follow = add_command(
        "follow",
        commands.follow,
        _topic,
        _warehouse,
        _add_stream_args,
        _add_param_args,
        _add_session_args,
    )
    follow.add_argument("job", choices=commands.STREAMING_JOBS)

    report = add_command(
        "report",
        commands.report,
        _warehouse,
        _add_param_args,
        _add_save_args,
        _add_session_args,
    )
    report.add_argument(
        "name", choices=["dashboard", *commands.REPORTS, *commands.STREAMING_JOBS]
    )
    report.add_argument(
        "--from-database", action="store_true", help="read the serving tables over JDBC"
    )

    add_command("status", commands.status, _warehouse, _add_session_args)
    add_command(
        "import-history", commands.import_history, _warehouse, _add_session_args
    ).add_argument(
        "shipments",
        help="a Parquet table of record_id, the event fields and inserted_at",
    )
    add_command("backfill", commands.backfill_tables, _warehouse, _add_session_args)
    add_command("rebuild", commands.rebuild, _warehouse, _add_session_args)
    add_command("load-database", commands.load_database, _warehouse, _add_session_args)
    add_command(
        "compact", commands.compact, _warehouse, _add_session_args
    ).add_argument(
        "--also",
        nargs="+",
        choices=MESSAGE_TABLES,
        default=[],
        help="large tables to rewrite as well",
    )

    add_command("train", commands.train, _warehouse, _add_session_args)
    run = add_command(
        "run", commands.run_plan, _add_param_args, _add_save_args, _add_session_args
    )
    run.add_argument(
        "plan", choices=plans(), metavar="PLAN", help="one of those that 'list' shows"
    )
    run.add_argument(
        "--data", required=True, metavar="DIR", help="folder of the input tables"
    )
    add_command("list", commands.list_plans)
    return parser


def _add_session_args(parser: ArgumentParser) -> None:
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    _add_key_value_option(parser, "--conf", "a Spark setting")


def _add_export_args(parser: ArgumentParser) -> None:
    parser.add_argument("exports", help="a Latin-1 CSV file, or a folder of them")


def _warehouse(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse", required=True, metavar="DIR", help="root folder of the tables"
    )


def _topic(parser: ArgumentParser) -> None:
    backend_group = parser.add_mutually_exclusive_group(required=True)
    backend_group.add_argument(
        "--kafka", metavar="SERVERS", help="Kafka bootstrap servers"
    )
    backend_group.add_argument(
        "--topic-dir", metavar="DIR", help="a folder that stands in for the topic"
    )
    parser.add_argument(
        "--topic",
        default=DEFAULT_TOPIC,
        help="name of the topic (default: %(default)s)",
    )
    _add_key_value_option(
        parser, "--kafka-option", "an option of Spark's Kafka connector"
    )


def _add_stream_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoints",
        metavar="DIR",
        help="folder of the checkpoints (default: in the warehouse)",
    )
    limit_help = f"Kafka messages (default: {BATCH_LIMIT}), or files of a folder, per micro-batch"
    parser.add_argument("--batch-limit", type=int, metavar="N", help=limit_help)
    parser.add_argument(
        "--interval",
        help="keep running, with a trigger such as '5 seconds' (default: catch up)",
    )


def _add_param_args(parser: ArgumentParser) -> None:
    _add_key_value_option(
        parser, "--set", "a parameter of the job's function, such as limit=10"
    )


def _add_save_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--save",
        metavar="DIR",
        help="write the whole result to a new Parquet folder instead",
    )


def _add_key_value_option(parser: ArgumentParser, flag: str, help_text: str) -> None:
    parser.add_argument(
        flag,
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help=help_text,
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value
