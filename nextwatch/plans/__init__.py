"""End-to-end jobs over a folder of input tables.

Each public function takes ``(spark, root)`` where ``root`` is the folder
holding the input tables as ``<name>.parquet``, plus keyword options, and
returns a DataFrame.  Jobs that persist results write them under an output
folder (by default a fresh run folder under the session's shared folder).
"""
