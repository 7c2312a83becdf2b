"""citylens: batch and streaming analytics over delivered world-city text files, on Spark.

Subpackages
-----------
functions   Column-expression helpers (field parsing, logarithmic classes, keys, hashing).
sources     Readers that turn raw line tables or text files into typed DataFrames.
operators   DataFrame -> DataFrame analytics: cleaning, statistics, histograms, ranking,
            joins, clustering, point counts, word generation.
plans       Complete jobs over a data folder: they read inputs, run operators and write outputs.
streaming   Structured Streaming versions of the jobs for files that keep landing.
"""

__version__ = "0.1.0"
