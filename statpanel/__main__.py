"""CLI entry point for ``python -m statpanel``."""

from statpanel.cli import main

if __name__ == "__main__":
    main()
