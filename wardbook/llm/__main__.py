"""Entry point for running the text operators with ``python -m wardbook.llm`` or ``spark-submit``."""

from wardbook.llm.cli import main

if __name__ == "__main__":
    main()
