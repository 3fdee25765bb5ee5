"""Entry point for ``python -m chartferry``; can also be passed to ``spark-submit``."""

from chartferry.cli import main

main()
