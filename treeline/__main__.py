"""CLI entry point for `python -m treeline` and spark-submit."""

from treeline.cli import main

if __name__ == "__main__":
    main()
