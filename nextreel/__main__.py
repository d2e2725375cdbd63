"""Entry point for ``python -m nextreel`` and ``spark-submit``."""

import sys

from nextreel.cli import main

sys.exit(main())
