import sys

from tablecraft.jobs.cli import main

sys.exit(main(sys.argv[1:]))
