"""CLI entry point for `python -m lastro` and `spark-submit lastro/__main__.py`."""

from lastro.cli import main

if __name__ == "__main__":
    main()
