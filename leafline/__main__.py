"""CLI entry point for ``python -m leafline`` and ``spark-submit``."""

from leafline.cli import main

if __name__ == "__main__":
    main()
