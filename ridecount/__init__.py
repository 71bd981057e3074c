"""ridecount: count prediction for tabular data on Spark.

The toolkit reads raw CSV exports in legacy charsets, cleans and encodes stop
visits, builds features, imputes and scales, samples and splits by a keyed
hash, fits tree ensembles and least squares with Spark MLlib, and turns model
outputs into non-negative integer counts with error metrics and feature
rankings. Every step is a DataFrame -> DataFrame operator, so Catalyst plans the
whole chain and the work scales with the cluster.
"""

__version__ = "0.1.0"
