"""Named jobs over a folder of landed tables.

Each public function here takes ``(spark, root)``, where ``root`` holds the
landed tables as ``<name>.parquet``, and returns the job's result as a lazy
DataFrame.  Jobs that also write (bronze, silver, gold, exports) have
companion ``write_*`` / ``run_*`` functions taking explicit output paths.
"""
