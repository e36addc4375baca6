"""Entry point for `python -m cadinho` and `spark-submit`."""

from cadinho.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
