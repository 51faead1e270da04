"""The analyses.  Each is a function ``(spark, root, ...)`` returning a DataFrame.

``root`` is the folder holding the input tables as ``<name>.parquet``.
Analyses of one quarter take ``year`` and ``quarter`` (by default the fourth
quarter of 2022: digital-inclusion items are asked only in fourth quarters).
"""
