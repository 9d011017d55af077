"""CLI entry point for ``python -m rooftree`` and ``spark-submit``."""

import sys

from rooftree.cli import main

if __name__ == "__main__":
    sys.exit(main())
