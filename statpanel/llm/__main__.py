"""Run a job on a corpus: ``python -m statpanel.llm JOB SOURCE``."""

from statpanel.cli import main
from statpanel.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
