"""vinsift: label cleaning and VIN-to-model classification on Spark.

The package turns noisy labelled vehicle observations into clean training
labels, builds character n-gram features, selects and trains a multiclass
boosted-tree model by stratified nested cross-validation, and scores tables or
streams of VINs and JSON requests. Every step is a DataFrame plan, so it runs
unchanged from a laptop to a large cluster.
"""

__all__ = ["config", "session"]
