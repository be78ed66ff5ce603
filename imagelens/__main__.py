"""CLI entry point for `python -m imagelens`, also usable as the spark-submit application file."""

import sys

from imagelens.cli import main

if __name__ == "__main__":
    sys.exit(main())
