"""Air-quality analytics and next-hour forecasting on Spark.

The package turns station feeds, topic messages, Parquet archives, official hourly
sheets and weather history into clean hourly series, joins them by place and time,
trains next-hour regressors per pollutant, scores live streams and produces the
serving tables and reports (forecast view, error view, warnings, rankings).

Layout:
    functions  column expressions (pollutant codes, time handling, bands, categories)
    sources    readers and parsers for every input kind
    operators  reusable DataFrame -> DataFrame building blocks (labels, statistics, sampling)
    plans      end-to-end compositions (history, archive, models, reports, live views)
    streaming  Structured Streaming jobs with checkpoints and idempotent sinks
    jobs       one entry point per query, taking (spark, data_dir)
"""

__version__ = "0.1.0"
