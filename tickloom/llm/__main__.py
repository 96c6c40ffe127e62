"""Run one of the corpus jobs: ``python -m tickloom.llm JOB DATA_DIR [--out OUT_DIR]``."""

from tickloom.__main__ import discover_jobs, main
from tickloom.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs), package="tickloom.llm")
