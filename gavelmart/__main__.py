"""Entry point for `python -m gavelmart` and for spark-submit."""

from gavelmart.cli import main

if __name__ == "__main__":
    main()
