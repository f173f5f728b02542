"""CLI entry point for ``python -m tabforest`` and ``spark-submit``."""

from tabforest.cli import main

main()
