"""CLI entry point: run ``python -m lakescout`` or pass this file to ``spark-submit``."""

import sys

from lakescout.cli import main

if __name__ == "__main__":
    sys.exit(main())
