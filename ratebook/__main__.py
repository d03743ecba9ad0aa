"""Entry point for `python -m ratebook` and `spark-submit`."""

from ratebook.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
