"""Built-in queries: functions that take (spark, data_dir) and return a DataFrame.

`data_dir` is a store or a folder of plain `<table>.parquet` tables, and also contains the inputs described in
`meterbook.sources.inputs`. It is treated as read-only. Queries that write use a new scratch folder under
`spark.checkpoint.dir` that exists for the lifetime of the application; to persist their output, call the
underlying job with your own output location.
"""
