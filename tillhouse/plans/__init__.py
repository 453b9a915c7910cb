"""End-to-end jobs that run the load, star schema, mart and quality steps in order."""
