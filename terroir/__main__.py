"""Entry point for `python -m terroir` and spark-submit."""

import sys

from terroir.cli import main

if __name__ == "__main__":
    sys.exit(main())
