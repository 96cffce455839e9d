"""Feature engineering, modelling and forecasting for large tables on Apache Spark.

``functions`` builds column expressions, ``operators`` transforms DataFrames, ``models`` handles training and tuning,
``sources`` handles I/O, and ``plans`` and ``streaming`` combine them into runnable jobs.
"""

__version__ = "0.1.0"
