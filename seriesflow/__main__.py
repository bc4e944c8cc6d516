import sys

from seriesflow.cli import main

sys.exit(main())
