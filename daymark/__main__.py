"""CLI entry point for ``python -m daymark`` and ``spark-submit``."""

import sys

from daymark.cli import main

sys.exit(main())
