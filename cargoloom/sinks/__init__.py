"""Output sinks: the Parquet warehouse, a relational database and a document database."""
