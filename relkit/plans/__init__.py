"""Named jobs. Each public job takes ``(spark, base_dir)`` plus keyword parameters
and returns a DataFrame; ``base_dir`` holds one ``<table>.parquet`` per table."""
