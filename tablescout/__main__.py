"""Entry point for ``python -m tablescout`` and ``spark-submit``."""

from tablescout.cli import main

if __name__ == "__main__":
    main()
