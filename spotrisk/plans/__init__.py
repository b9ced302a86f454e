"""Job entry points. Each takes a SparkSession, an input directory and ``out_dir``, and returns a DataFrame.

Jobs that share an ``out_dir`` reuse the prices, weather and models stored there. If ``out_dir`` is omitted,
a job reads only the input data and writes to a new directory under ``spark.checkpoint.dir``.
Input data is never modified.
"""
