"""Entry point for ``python -m playlens`` and ``spark-submit``."""

from playlens.cli import main

main()
