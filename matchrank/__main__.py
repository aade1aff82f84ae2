"""CLI entry point for ``python -m matchrank`` and ``spark-submit``."""

import sys

from matchrank.cli import main

if __name__ == "__main__":
    sys.exit(main())
