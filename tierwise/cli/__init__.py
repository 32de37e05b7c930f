"""Command-line interface with one command per job, stream and query."""
