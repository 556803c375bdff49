"""CLI entry point for `python -m swipeworks` and spark-submit."""

import sys

from swipeworks.cli import main

if __name__ == "__main__":
    sys.exit(main())
