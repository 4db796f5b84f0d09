"""CLI entry point for ``python -m minutemill`` and ``spark-submit``."""

import sys

from minutemill.cli import main

if __name__ == "__main__":
    sys.exit(main())
