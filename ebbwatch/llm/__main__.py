"""Corpus CLI entry point for ``python -m ebbwatch.llm`` and ``spark-submit``."""

from ebbwatch.llm.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
