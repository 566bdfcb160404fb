"""buyerlens: customer analytics on Spark.

Raw customer and transaction landing data goes through bronze, silver and gold
tables; recency, frequency and monetary features per customer feed a churn
classifier, a BG/NBD purchase forecast and a Gamma-Gamma spend model. Every
step is a DataFrame operator, so the work runs on the cluster at any size.
"""

__version__ = "0.1.0"
