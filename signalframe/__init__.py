"""signalframe: supervised learning on labelled multichannel recordings with Spark.

Recording files (one subject's age on line 1, one sample of channel values per
later line) become DataFrames of labelled samples; training rows are balanced
per label; channels are indexed or scaled; tree, forest, boosted, linear,
logistic and factorization-machine models from ``pyspark.ml`` are fitted,
tuned and scored; errors come back as tables. A live sample feed is handled
with Structured Streaming.

Sub-packages:

* ``functions``  -- column expressions that read recording text.
* ``sources``    -- readers for delivered files and the live feed.
* ``operators``  -- ingest, balancing, channel features, models, metrics, tuning.
* ``plans``      -- end-to-end jobs and reports, each ``(spark, data_dir) -> DataFrame``.
* ``streaming``  -- continuous ingest and scoring of files and of the feed.
"""

__version__ = "0.1.0"
