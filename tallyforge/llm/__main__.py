"""CLI entry point for the training-data jobs: `python -m tallyforge.llm corpus JOB --data-dir FOLDER`."""

from tallyforge.cli import main
from tallyforge.llm import jobs

if __name__ == "__main__":
    main(domains={"corpus": jobs})
