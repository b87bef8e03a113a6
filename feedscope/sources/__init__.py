"""Data I/O: schemas, table readers and writers, text exports and the SQL catalog."""
