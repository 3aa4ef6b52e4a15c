"""CLI entry point for ``python -m ridetrace`` and ``spark-submit``."""

from ridetrace.cli import main

if __name__ == "__main__":
    main()
