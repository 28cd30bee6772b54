"""Table schemas, readers and feed ingestion."""
