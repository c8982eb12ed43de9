"""``python -m tableforge``: see ``tableforge.cli``."""

import sys

from tableforge.cli import main

sys.exit(main())
