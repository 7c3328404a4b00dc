"""Entry point for ``python -m pingtrail`` and ``spark-submit pingtrail/__main__.py``."""

import sys

from pingtrail.cli import main

sys.exit(main())
