"""Data I/O: explicit schemas, input tables, output folders and snapshots."""
