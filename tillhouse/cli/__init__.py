"""Command-line interface. Each command exits with 0 on success and 1 on failure, so any scheduler can run it."""
