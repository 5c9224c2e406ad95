"""Run a job with ``python -m cohortlens`` or ``spark-submit``."""

from cohortlens.cli import main

main()
