"""CLI entry point for ``python -m ringtally`` and ``spark-submit``."""

from ringtally.cli import main

if __name__ == "__main__":
    main()
