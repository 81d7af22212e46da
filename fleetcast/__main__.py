"""CLI entry point for ``python -m fleetcast`` and ``spark-submit``."""

from fleetcast.cli import main

if __name__ == "__main__":
    main()
