"""Jobs that bind operators to the raw tables; each takes (spark, data_dir)."""
