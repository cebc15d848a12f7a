"""Command-line entry point: ``python -m footfall.llm JOB FOLDER`` runs one corpus job."""

import sys

from footfall.llm import jobs
from footfall.plans.__main__ import get_module_jobs, main

if __name__ == "__main__":
    sys.exit(main(jobs=get_module_jobs(jobs)))
