"""CLI entry point for ``python -m tracetally`` and ``spark-submit``."""

import sys

from tracetally.cli import main

if __name__ == "__main__":
    sys.exit(main())
