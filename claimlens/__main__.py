"""Entry point for ``python -m claimlens`` and for ``spark-submit``."""

from claimlens.cli import main

if __name__ == "__main__":
    main()
