"""Entry point for ``python -m rallynest``."""

from rallynest.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
