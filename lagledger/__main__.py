"""Entry point for ``python -m lagledger``. See :mod:`lagledger.cli`."""

from lagledger.cli import main

if __name__ == "__main__":
    main()
