"""CLI entry point for `python -m storymart` and spark-submit."""

from storymart.cli import main

main()
