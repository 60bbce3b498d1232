"""CLI entry point, for `python -m broadsheet` or as the application file of `spark-submit`."""

from broadsheet.commands import main

if __name__ == "__main__":
    main()
