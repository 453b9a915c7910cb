"""CLI entry point. Run ``python -m tillhouse`` or pass this file to ``spark-submit``."""

import sys

from tillhouse.cli.main import main

if __name__ == "__main__":
    sys.exit(main())
