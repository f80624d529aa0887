"""CLI entry point, also usable as the ``spark-submit`` application file."""

import sys

from tarnwatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
