"""Command-line entry point for the corpus jobs: ``python -m voltsift.llm``."""

from voltsift.cli import main
from voltsift.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
