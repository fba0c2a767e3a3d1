"""Entry point for ``python -m citeweave`` and ``spark-submit``."""

import sys

from citeweave.cli import main

if __name__ == "__main__":
    sys.exit(main())
