"""CLI entry point for ``python -m hintlens`` and ``spark-submit``."""

from hintlens.cli import main

if __name__ == "__main__":
    main()
