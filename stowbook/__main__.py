"""CLI entry point for ``python -m stowbook`` and ``spark-submit``."""

from stowbook.cli import main

if __name__ == "__main__":
    main()
