"""jamcast: road-sensor speed analytics and short-term congestion forecasting on Spark.

Raw speed messages become typed readings, per-minute speed buckets, labelled
feature vectors built from each sensor's neighbours, one speed-class model per
sensor and clear-or-congested forecasts.  Every stage is a DataFrame
transformation, so the same code runs on a laptop and on a large cluster.
"""

__all__ = ["session"]
