"""Entry point for running the package with ``python -m wardbook`` or ``spark-submit``."""

from wardbook.cli import main

if __name__ == "__main__":
    main()
