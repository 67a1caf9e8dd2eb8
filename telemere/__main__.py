"""Run with `python -m telemere`, or pass this file to `spark-submit`."""

from telemere.cli import main

if __name__ == "__main__":
    main()
