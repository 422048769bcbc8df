"""Ready-made jobs: each function takes a SparkSession and a data folder and
returns the lazy DataFrame of one report."""
