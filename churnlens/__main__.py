"""CLI entry point for ``python -m churnlens`` and ``spark-submit``."""

import sys

from churnlens.cli import main

if __name__ == "__main__":
    sys.exit(main())
