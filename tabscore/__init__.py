"""tabscore: train, validate, store and apply linear scoring models with Spark.

The package turns raw tabular exports (CSV lines or typed tables) into labeled
feature vectors, fits linear, ridge, logistic and SVM models by distributed
gradient steps, reports regression and classification metrics, stores models
as JSON records with their category dictionaries, and applies stored models to
tables and streams of search requests.

Layout:
  functions/  column expressions (cell parsing, trimming, hashing)
  sources/    readers and writers (tables, CSV lines, model files, job settings)
  operators/  DataFrame -> DataFrame building blocks (encoding, training, metrics,
              validation, scoring, document change feeds, profiling)
  plans/      named jobs over a folder of tables, one function per job
  streaming/  Structured Streaming jobs over the request and document feeds
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
