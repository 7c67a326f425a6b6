"""CLI entry point for `python -m shelfstream` and `spark-submit`."""

from shelfstream.cli import main

main()
