"""``python -m epilake``: see :mod:`epilake.cli`."""

import sys

from epilake.cli import main

sys.exit(main())
