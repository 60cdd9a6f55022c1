"""CLI entry point for `python -m netweft` and spark-submit."""

import sys

from netweft.cli import main

if __name__ == "__main__":
    sys.exit(main())
