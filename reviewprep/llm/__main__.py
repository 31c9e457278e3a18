"""Run a predefined corpus query on a directory of Parquet tables, or list the available queries."""

from reviewprep.llm import queries
from reviewprep.queries.__main__ import main

if __name__ == "__main__":
    main(topics=[queries])
