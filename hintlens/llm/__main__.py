"""Command line: ``python -m hintlens.llm QUERY DATA [options]`` runs a corpus query."""

from hintlens.cli import main
from hintlens.llm import queries
from hintlens.plans.catalog import discover_queries

if __name__ == "__main__":
    main(queries=discover_queries([queries]))
