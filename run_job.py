"""Entry point for ``spark-submit``. Takes the same arguments as ``python -m lapwright``."""

from lapwright.cli import main

if __name__ == "__main__":
    main()
