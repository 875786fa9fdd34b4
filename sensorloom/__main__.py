"""CLI entry point for ``python -m sensorloom`` and ``spark-submit``."""

from sensorloom.cli import main

if __name__ == "__main__":
    main()
