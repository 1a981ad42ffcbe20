"""Entry point for ``python -m iocflow`` and ``spark-submit``."""

import sys

from iocflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
