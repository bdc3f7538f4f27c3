"""Entry point for ``python -m crosscurrent``."""

from crosscurrent.cli import main

if __name__ == "__main__":
    main()
