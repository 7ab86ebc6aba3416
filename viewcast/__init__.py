"""viewcast: page-view log analytics and a word-to-view-range model on Spark.

The library reads hourly page-view logs, cleans and profiles them, builds the
vocabulary of title words, trains a Naive Bayes-style model that links title
words to ranges of view counts, ranks the likely ranges for whole tables of
titles, and computes the observed means needed to check those forecasts.

Every operator is a DataFrame transformation, source or sink built from
Spark's own functions, so Catalyst plans it and the work scales with the
cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
