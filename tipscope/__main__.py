"""CLI entry point for ``python -m tipscope`` and ``spark-submit``."""

import sys

from tipscope.cli import main

if __name__ == "__main__":
    sys.exit(main())
