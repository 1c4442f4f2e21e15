"""salescope: customer and sales analytics as Spark DataFrame operators.

Every operator takes DataFrames and returns a DataFrame. Nothing is collected
except bounded things (rank boundaries, model parameters, cluster centres).
Sub-packages:

* ``sources``   -- reading and validating sales lines and uploaded sales files
* ``functions`` -- shared column expressions and distributed helpers
* ``operators`` -- the analytics: scoring, churn, cohorts, products, baskets,
  look-alikes, clustering, anomalies, time series, campaigns, reports
* ``plans``     -- whole jobs that read tables from a folder and run operators
* ``streaming`` -- continuous versions of the load jobs
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
