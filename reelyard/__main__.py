"""Entry point for ``python -m reelyard`` and ``spark-submit``."""

from reelyard.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
