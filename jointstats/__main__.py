"""CLI entry point for `python -m jointstats` and `spark-submit`."""

from jointstats.cli import main

if __name__ == "__main__":
    main()
