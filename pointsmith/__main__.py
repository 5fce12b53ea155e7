"""Entry point for ``python -m pointsmith`` and for ``spark-submit``."""

from pointsmith.cli import main

if __name__ == "__main__":
    main()
