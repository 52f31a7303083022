"""Entry point for ``python -m spokehouse`` and ``spark-submit``."""

import sys

from spokehouse.cli import main

sys.exit(main())
