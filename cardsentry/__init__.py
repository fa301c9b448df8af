"""Card-fraud analytics on Spark.

Ingest and validate transaction tables, profile gaps, outliers and correlations,
impute and derive model features, train and tune a class-weighted boosted-tree
classifier, score transactions in batch, per request table and as a stream, and
watch for the data and prediction drift that calls for retraining.

Every job is a function from DataFrames (or a table folder) to a DataFrame, so
Catalyst plans the whole flow and only aggregates ever reach the Spark driver.
"""

__version__ = "0.1.0"
