"""CLI for publishing exports, ingesting the topic, generating reports, maintaining a warehouse and running plans."""

import logging
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from cargoloom.cli.options import build_parser

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, or 1 on a source, sink or parameter error."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cargoloom").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except (PySparkException, Py4JJavaError, OSError, ValueError) as error:
        log.error("%s", error)
        return 1
    return 0
