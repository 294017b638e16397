"""CLI entry point for ``python -m reelreport`` and spark-submit."""

from reelreport.cli import main

if __name__ == "__main__":
    main()
