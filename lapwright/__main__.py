"""CLI entry point for ``python -m lapwright``."""

from lapwright.cli import main

if __name__ == "__main__":
    main()
