"""CLI entry point. Run `python -m embedmill`, or pass this file to `spark-submit`."""

import sys

from embedmill.cli import main

sys.exit(main())
