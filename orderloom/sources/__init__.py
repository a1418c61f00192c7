"""Table I/O: inputs with explicit schemas, delivered files, the table store and scratch storage."""
