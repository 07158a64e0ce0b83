"""Entry point for ``python -m voltsift`` and for ``spark-submit``."""

from voltsift.cli import main

if __name__ == "__main__":
    main()
