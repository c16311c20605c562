"""Entry point for ``python -m landbase`` and ``spark-submit``."""

import sys

from landbase.cli import main

if __name__ == "__main__":
    sys.exit(main())
