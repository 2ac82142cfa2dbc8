"""CLI entry point for ``python -m hearthledger`` and ``spark-submit``."""

import sys

from hearthledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
