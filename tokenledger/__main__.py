"""Entry point for `python -m tokenledger` and `spark-submit`."""

import sys

from tokenledger.cli import main

sys.exit(main())
