"""pairlab: learn image similarity from labelled image collections on Spark.

The package turns raw image folders into standardised, class-filed image tables, draws
reproducible same-class and different-class pairs, runs a shared-weight convolutional
twin network over them, and reports how well it separates classes.  Every step is a
DataFrame operator, so jobs compose with ``DataFrame.transform`` and run unchanged from
a laptop session to a large cluster.

Layout:

- ``sources``   readers for the image, pair, checkpoint and metric tables and for folders of files
- ``functions`` column expressions (names, keys, hashes) and the small per-row helpers
                (PNG codec, pixel kernels, the network's NumPy forward and backward pass)
- ``operators`` DataFrame -> DataFrame operators grouped by subject
- ``plans``     jobs of ``(spark, tables_dir)`` that read the tables and run the operators
- ``streaming`` Structured Streaming jobs over landing folders
"""

__version__ = "0.1.0"
