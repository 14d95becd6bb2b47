import sys

from folioscope.cli import main

sys.exit(main())
