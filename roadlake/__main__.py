"""Entry point for ``python -m roadlake`` and ``spark-submit``."""

from roadlake.cli import main

if __name__ == "__main__":
    main()
