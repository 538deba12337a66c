"""Storage layer: Parquet tables with atomic commits, and the DML statements that modify them."""
