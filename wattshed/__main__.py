"""Entry point for ``python -m wattshed``."""

import sys

from wattshed.cli import main

sys.exit(main())
