"""Entry point for ``python -m hoopline`` and ``spark-submit``."""

from hoopline.cli import main

if __name__ == "__main__":
    main()
