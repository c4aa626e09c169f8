"""Entry point for ``python -m spotband`` and ``spark-submit``."""

import sys

from spotband.cli import main

sys.exit(main())
