import sys

from seriesflow.llm.cli import main

sys.exit(main())
