"""End-to-end jobs: racing feed, complaint records, control tables and instruction data."""
