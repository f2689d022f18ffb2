"""CLI entry point for ``python -m kitwatch`` and ``spark-submit``."""

from kitwatch.cli import main

main()
