"""Jobs of (spark, data_dir) over the named tables: preparation, modeling and inbox ingestion."""
