"""Input file ingestion and validation, and work directory management."""
