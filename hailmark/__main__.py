"""CLI entry point for `python -m hailmark` and spark-submit."""

from hailmark.cli import main

if __name__ == "__main__":
    main()
