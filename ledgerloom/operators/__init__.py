"""Table-level operators: quality checks, maintenance, masking, replication."""
