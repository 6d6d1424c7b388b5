"""Named end-to-end jobs. Each takes ``(spark, data_dir)`` plus keyword options and
returns a DataFrame; ``data_dir`` holds one ``<table>.parquet`` dataset per table."""
