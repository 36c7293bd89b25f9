"""Entry point for `python -m gustline` and for spark-submit."""

import sys

from gustline.cli import main

if __name__ == "__main__":
    sys.exit(main())
