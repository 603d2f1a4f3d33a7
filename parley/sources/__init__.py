"""Reading and writing the chat tables: the typed Parquet bundle and the
relational-database connector."""
