"""CLI entry point for ``python -m jobstrata`` and ``spark-submit``."""

import sys

from jobstrata.cli import main

if __name__ == "__main__":
    sys.exit(main())
