"""Operators that prepare text corpora and embeddings for language-model training.

Each module holds one operator: functions over DataFrames with their parameters,
and a job ``(spark, input_dir) -> DataFrame`` that applies the operator to a whole
table. Nothing else in the library depends on this subpackage.
"""
