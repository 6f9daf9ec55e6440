"""Entry point for ``python -m eventlake`` and ``spark-submit``."""

from eventlake.cli import main

main()
