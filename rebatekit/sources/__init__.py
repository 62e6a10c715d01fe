"""Table schemas, readers and writers, sheet assembly, documents and archives."""
