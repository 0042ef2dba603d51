"""Entry point for `python -m chartloom` and for spark-submit."""

from chartloom.cli import main

main()
