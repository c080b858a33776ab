"""Entry point for ``python -m cairnway`` and ``spark-submit``."""

from cairnway.cli import main

if __name__ == "__main__":
    main()
