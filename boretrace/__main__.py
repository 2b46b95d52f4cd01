"""Entry point for ``python -m boretrace``; see ``boretrace.cli``."""

import sys

from boretrace.cli import main

if __name__ == "__main__":
    sys.exit(main())
