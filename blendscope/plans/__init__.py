"""Jobs a user runs. Each takes ``(spark, data_dir, ...)`` where ``data_dir``
is a folder of landed exports (``p1_log``, ``p2_additions``, ``p2_orders``
as Parquet) and returns a DataFrame; nothing runs until it is consumed."""
