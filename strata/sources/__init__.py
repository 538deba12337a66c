"""Data sources: a relational database, or an export with its change logs."""
