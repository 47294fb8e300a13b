"""Entry point for `python -m terroir.llm` and spark-submit."""

import sys

from terroir.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
