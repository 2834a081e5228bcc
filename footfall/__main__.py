"""Entry point for ``python -m footfall`` and ``spark-submit``."""

from footfall.cli import main

if __name__ == "__main__":
    main()
