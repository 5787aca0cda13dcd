"""CLI entry point for `python -m clickmill` and `spark-submit clickmill/__main__.py`."""

import sys

from clickmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
