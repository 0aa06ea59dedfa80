import sys

from weirhouse.cli import main

sys.exit(main())
