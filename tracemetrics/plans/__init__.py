"""End-to-end jobs. Each query function takes ``(spark, tables_dir)`` and returns
the result DataFrame without collecting it; job functions that write tables take
explicit output paths."""
