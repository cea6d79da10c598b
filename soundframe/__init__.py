"""soundframe: music catalogue and chart analytics on Spark DataFrames.

Sub-packages:

* ``sources``   - typed loaders for the song catalogue, the chart feed and song lookups.
* ``functions`` - column expressions: tolerant parsing, decades, keyed sampling, vectors.
* ``operators`` - DataFrame-to-DataFrame building blocks: reports, quality checks, sketches,
  feature scaling, PCA, k-means, similarity search and the ALS recommender.
* ``plans``     - end-to-end jobs that read a folder of tables and return one result.
* ``streaming`` - Structured Streaming jobs over the chart feed.
"""

__version__ = "0.1.0"
