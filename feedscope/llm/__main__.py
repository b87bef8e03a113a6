"""Command-line entry point for the corpus jobs: `python -m feedscope.llm JOB DATA_DIR [options]`."""

from feedscope.cli import main
from feedscope.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
