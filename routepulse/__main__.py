"""CLI entry point for ``python -m routepulse``."""

from routepulse.cli import main

if __name__ == "__main__":
    main()
