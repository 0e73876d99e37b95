"""CLI entry point for ``python -m candlewick`` and ``spark-submit``."""

import sys

from candlewick.cli import main

if __name__ == "__main__":
    sys.exit(main())
