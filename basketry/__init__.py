"""Customer segmentation of retail invoice lines on Apache Spark.

Raw invoice lines go through cleaning, a per-customer roll-up, lifecycle
days, z-scores, principal components, quantile bands and K-Means clusters,
and feed a set of summary, distribution and report jobs.  Every step is a
function from DataFrame to DataFrame, so the steps compose with
``DataFrame.transform`` and run wherever the session runs.
"""

__all__ = ["session", "tables"]
