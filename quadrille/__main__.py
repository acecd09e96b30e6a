"""Entry point for ``python -m quadrille`` and for ``spark-submit``."""

from quadrille.cli import main

if __name__ == "__main__":
    main()
