"""sightline: predict a distance from tables of small square images, and analyse the runs behind it.

Every operator is a function from Spark DataFrames to DataFrames (or a thin ``pyspark.ml``
stage around one), so the same code runs on a laptop session and on a large cluster.

Sub-packages:

- ``sources``   read and write the raw tables: image files, label rows, run and trial logs, submissions.
- ``functions`` column-level helpers: keyed random numbers, distributed ordinals, exact percentiles.
- ``operators`` image, feature, scaling, projection, neighbour and model operators on DataFrames.
- ``plans``     end-to-end jobs (diagnostics, experiment analysis, training and search) that read tables.
- ``streaming`` incremental versions of the ingest jobs for Structured Streaming.
"""

__version__ = "0.1.0"
