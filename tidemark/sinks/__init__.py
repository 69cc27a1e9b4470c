"""Writers: parquet tables, relational tables, key-value hashes, topics and labelled lines."""
