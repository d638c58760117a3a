import sys

from wiretally.cli import main

sys.exit(main())
