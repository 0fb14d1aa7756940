"""CLI entry point for ``python -m corkboard`` and ``spark-submit``."""

from corkboard.cli import main

if __name__ == "__main__":
    main()
