"""Entry point for ``python -m seasonlake`` and ``spark-submit``."""

import sys

from seasonlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
