"""Writers: partitioned Parquet with dynamic overwrite, JSON documents, CSV."""
