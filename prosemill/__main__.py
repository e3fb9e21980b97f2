"""CLI entry point for ``python -m prosemill`` and ``spark-submit``."""

from prosemill.cli import main

if __name__ == "__main__":
    main()
