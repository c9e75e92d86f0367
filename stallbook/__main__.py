"""CLI entry point. Run ``python -m stallbook`` or pass this file to spark-submit."""

from stallbook.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
