"""Jobs: named analyses over a data folder, each a function of (spark, data_dir)."""
