"""Entry point for ``python -m haggle``."""

from haggle.cli import main

if __name__ == "__main__":
    main()
