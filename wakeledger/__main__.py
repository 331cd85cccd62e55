"""Entry point for ``python -m wakeledger`` and for ``spark-submit``."""

from wakeledger.cli import main

if __name__ == "__main__":
    main()
