"""Entry point for `python -m marketlayers` and `spark-submit`."""

import sys

from marketlayers.cli import main

if __name__ == "__main__":
    sys.exit(main())
