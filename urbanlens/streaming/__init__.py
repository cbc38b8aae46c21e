"""Exactly-once ingestion of extract files as they arrive, and running counts over them."""
