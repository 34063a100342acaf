"""CLI entry point for `python -m genosieve` and `spark-submit`."""

from genosieve.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
