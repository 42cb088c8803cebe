"""Entry point for ``python -m larkhouse`` and ``spark-submit``."""

import sys

from larkhouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
