"""CLI entry point for ``python -m meterlake`` and ``spark-submit``."""

import sys

from meterlake.cli import main

sys.exit(main())
