"""qualis: data-quality auditing, cleaning and exploratory statistics on Spark.

The package turns a raw survey extract into an audited, cleaned table and the
statistics an analyst reads off it: missing values, repeats, rule violations,
summaries, group profiles, correlations, outlier fences, chart data and
hypothesis tests. Every operator takes and returns a lazy DataFrame, so the
whole pipeline is planned by Catalyst and runs on the cluster.
"""

__version__ = "0.1.0"
