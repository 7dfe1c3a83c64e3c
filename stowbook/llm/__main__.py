"""Command-line entry point: ``python -m stowbook.llm JOB --source FOLDER [options]``."""

from stowbook.cli import main
from stowbook.llm import jobs
from stowbook.registry import discover_jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
