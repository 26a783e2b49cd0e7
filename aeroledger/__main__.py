"""Entry point for `python -m aeroledger` and for spark-submit."""

import sys

from aeroledger.cli import main

sys.exit(main())
