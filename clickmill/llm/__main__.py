"""Lets `python -m clickmill.llm` run the command line of the text operators."""

import sys

from clickmill.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
