"""CLI entry point for `python -m cargoloom` and spark-submit."""

import sys

from cargoloom.cli import main

sys.exit(main())
