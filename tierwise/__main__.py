"""Entry point for ``python -m tierwise`` and for ``spark-submit``."""

import sys

from tierwise.cli.main import main

if __name__ == "__main__":
    sys.exit(main())
