"""Entry point for ``python -m wayhouse`` and ``spark-submit``."""

import sys

from wayhouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
