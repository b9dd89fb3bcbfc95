"""Entry point for ``python -m tonnewise``."""

from tonnewise.cli import main

if __name__ == "__main__":
    main()
