"""Persistent tables that ingest events incrementally, from either scheduled deliveries or streams."""
