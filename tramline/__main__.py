"""Entry point for `python -m tramline` and spark-submit."""

from tramline.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
