"""End-to-end jobs over a data directory that contains the four input tables.

Every public function in this package's modules is a plan: it takes a SparkSession and the data directory,
runs the job, and returns the result as a DataFrame. Plans that write tables also take `out_dir`,
the root of the output warehouse, which defaults to a new directory under spark.checkpoint.dir.
"""
