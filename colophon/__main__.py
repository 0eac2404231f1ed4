"""CLI entry point for ``python -m colophon`` and ``spark-submit``."""

import sys

from colophon.cli import main

if __name__ == "__main__":
    sys.exit(main())
