"""Command-line entry point for running a corpus query on a data directory."""

import sys

from citeweave import cli
from citeweave.llm import queries

COMMANDS = (
    queries.embedding_duplicates,
    queries.simhash_duplicates,
    queries.quality_scores,
    queries.token_shards,
    queries.url_verdicts,
    queries.personal_data,
    queries.benchmark_contamination,
    queries.toxicity_scores,
    queries.rendered_chats,
    queries.packed_sequences,
)

if __name__ == "__main__":
    sys.exit(cli.main(queries={command.__name__: command for command in COMMANDS}))
