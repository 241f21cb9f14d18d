"""Entry point for ``spark-submit`` and ``python -m changeweir``."""

import sys

from changeweir.cli import main

if __name__ == "__main__":
    sys.exit(main())
