"""Data I/O: source schemas, readers, result file parsing and table storage."""
