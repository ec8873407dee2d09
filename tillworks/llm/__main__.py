"""Run one corpus job: `python -m tillworks.llm JOB SOURCE [OUTPUT]`."""

import sys

from tillworks.cli import main
from tillworks.llm import jobs

if __name__ == "__main__":
    sys.exit(main(jobs={job.__name__: job for job in jobs.JOBS}))
