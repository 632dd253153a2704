"""Entry point for ``python -m wattvane`` and for ``spark-submit``."""

from wattvane.cli import main

if __name__ == "__main__":
    main()
