"""Entry point for ``python -m segmentry.llm`` and ``spark-submit``."""

from segmentry.llm.cli import main

if __name__ == "__main__":
    main()
