"""Entry point for the corpus jobs: ``python -m martwright.llm JOB ...``."""

import sys

from martwright.cli import main
from martwright.llm import jobs

if __name__ == "__main__":
    sys.exit(main(packages=[jobs]))
