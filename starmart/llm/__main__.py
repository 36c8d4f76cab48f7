"""Entry point for `python -m starmart.llm` and `spark-submit`."""

from starmart.llm.cli import main

if __name__ == "__main__":
    main()
