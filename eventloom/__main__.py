import sys

from eventloom.cli import main

sys.exit(main())
