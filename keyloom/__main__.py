"""Entry point for ``python -m keyloom``."""

import sys

from keyloom.cli import main

sys.exit(main())
