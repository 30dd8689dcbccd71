import sys

from trendweave.cli import main

sys.exit(main())
