"""Command-line interface for the corpus jobs: ``python -m gustline.llm JOB DATA_DIR [--SETTING VALUE ...]``."""

from gustline import cli
from gustline.llm import jobs

if __name__ == "__main__":
    cli.main(jobs={name: getattr(jobs, name) for name in jobs.__all__})
