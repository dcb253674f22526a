"""CLI entry point: run `python -m dialscope`, or pass this file to spark-submit."""

from dialscope.cli import main

if __name__ == "__main__":
    main()
