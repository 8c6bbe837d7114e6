"""Entry point for `python -m lakecourier` and `spark-submit`."""

import sys

from lakecourier.cli import main

sys.exit(main())
