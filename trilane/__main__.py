"""Entry point for ``python -m trilane`` and ``spark-submit``."""

from trilane.cli import main

if __name__ == "__main__":
    main()
