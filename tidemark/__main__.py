"""Entry point of ``python -m tidemark``."""

from tidemark.cli import main

main()
