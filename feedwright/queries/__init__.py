"""Jobs and reports exposed as `(spark, data_dir)` functions that run against an archive and return the result.

`data_dir` follows the layout described in `sources.archive`. Jobs that write use their own new tables under
`spark.checkpoint.dir`, so queries never touch production tables and are safe to rerun.
"""
