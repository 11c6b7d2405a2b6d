"""DataFrame -> DataFrame operators: decoding, buckets, neighbours, features, models, reports."""
