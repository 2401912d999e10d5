"""Stored tables: schemas, readers, payload parsers and the raw JSON envelope."""
