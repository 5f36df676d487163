"""File-stream ingestion and running totals with checkpointed state."""
