"""CLI entry point. Run ``python -m playfactor`` or pass this file to ``spark-submit``."""

from playfactor.cli import main

if __name__ == "__main__":
    main()
