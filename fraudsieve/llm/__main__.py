"""Command-line interface for the corpus jobs: ``python -m fraudsieve.llm JOB ...``."""

import sys

from fraudsieve.cli import main
from fraudsieve.llm.jobs import JOBS

if __name__ == "__main__":
    sys.exit(main(jobs={job.__name__: job for job in JOBS}))
