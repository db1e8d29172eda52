"""Entry point for ``python -m reviewsurge`` and ``spark-submit``."""

import sys

from reviewsurge.cli import main

if __name__ == "__main__":
    sys.exit(main())
