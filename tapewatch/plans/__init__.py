"""End-to-end jobs over a data folder, each a function of (spark, data_dir)."""
