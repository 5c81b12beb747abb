"""Entry point for ``python -m fraudmart`` and ``spark-submit``."""

from fraudmart.cli import main

if __name__ == "__main__":
    main()
