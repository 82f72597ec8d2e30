"""Source schemas, schema validation, text-export ingestion and table storage."""
