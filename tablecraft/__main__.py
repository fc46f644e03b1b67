"""CLI entry point for ``python -m tablecraft`` and ``spark-submit``."""

from tablecraft.cli import main

if __name__ == "__main__":
    main()
