"""Entry point for ``python -m billwright``. See :mod:`billwright.cli`."""

import sys

from billwright.cli import main

if __name__ == "__main__":
    sys.exit(main())
