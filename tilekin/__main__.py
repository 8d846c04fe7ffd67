"""CLI entry point for `python -m tilekin` and `spark-submit`."""

from tilekin.cli import main

if __name__ == "__main__":
    main()
