"""Named jobs: each takes (spark, input folder) and returns a DataFrame.

``layers`` assembles staging, dimensions and facts lazily from a folder of raw
tables; ``queries`` holds one job per analysis; ``builds`` the scheduled
rebuilds that write tables; ``snapshots`` the type-2 history jobs;
``incremental`` the batch-by-batch load of the sales fact.
"""
