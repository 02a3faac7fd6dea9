"""Command-line jobs: ``python -m tablecraft.jobs <job> ...`` (see ``--help``)."""
