"""CLI entry point for ``python -m fleetwake`` and ``spark-submit``."""

from fleetwake.cli import main

if __name__ == "__main__":
    main()
