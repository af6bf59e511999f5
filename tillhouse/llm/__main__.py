"""Entry point for `python -m tillhouse.llm` and for `spark-submit`."""

from tillhouse.llm.cli import main

if __name__ == "__main__":
    main()
