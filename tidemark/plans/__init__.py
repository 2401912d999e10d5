"""Jobs that read stored tables, run operators and write the layered tables."""
