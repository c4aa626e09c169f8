"""Entry point for ``python -m spotband.llm``."""

from spotband.llm.cli import main

if __name__ == "__main__":
    main()
