"""Training-data preparation: archives, extraction, deduplication, filtering, search and tokenization on Spark.

Nothing outside this package imports it. Operators take DataFrames; `queries` applies them to the tables of a
data folder.
"""
