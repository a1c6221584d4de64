"""CLI entry point for `python -m resaleworks` and `spark-submit`."""

from resaleworks.cli import main

if __name__ == "__main__":
    main()
