"""CLI entry point for ``python -m lessonledger`` and spark-submit."""

import sys

from lessonledger.cli import main

sys.exit(main())
