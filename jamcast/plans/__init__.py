"""Jobs: each reads the input tables from one folder, runs the operators and returns a DataFrame.

Job functions take (spark, data_dir) and keyword parameters; jobs that keep state write
under a fresh folder below spark.checkpoint.dir unless a store folder is passed.
"""
