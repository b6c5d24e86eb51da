"""Writers of products: ordered text tables, typed Parquet, per-version layout."""
