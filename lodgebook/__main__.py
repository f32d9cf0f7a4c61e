"""Entry point for `python -m lodgebook` and for spark-submit."""

from lodgebook.cli import main

if __name__ == "__main__":
    main()
