"""Entry point for ``python -m channelbook`` and ``spark-submit``."""

import sys

from channelbook.cli import main

if __name__ == "__main__":
    sys.exit(main())
