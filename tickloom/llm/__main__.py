"""Entry point for running the corpus job CLI with ``python -m tickloom.llm``."""

from tickloom.llm.cli import main

if __name__ == "__main__":
    main()
