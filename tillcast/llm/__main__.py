"""Entry point for running the corpus jobs with ``python -m tillcast.llm`` or ``spark-submit``."""

import sys

from tillcast.cli import main
from tillcast.jobs import discover_jobs
from tillcast.llm import queries

if __name__ == "__main__":
    sys.exit(main(jobs=discover_jobs(queries)))
