"""Entry point for ``python -m einklang`` and ``spark-submit``."""

from einklang.cli import main

if __name__ == "__main__":
    main()
