"""CLI entry point for ``python -m streamtable`` and ``spark-submit``."""

from streamtable.cli import main

if __name__ == "__main__":
    main()
