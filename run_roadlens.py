"""Launcher for spark-submit: ``spark-submit run_roadlens.py export SOURCE OUT`` (see ``roadlens.__main__``)."""

import sys

from roadlens.__main__ import main

if __name__ == "__main__":
    sys.exit(main())
