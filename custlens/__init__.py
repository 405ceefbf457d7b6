"""custlens: customer-profile analytics on Spark.

The library folds a keyed log of name, email and phone updates into one
profile per customer with the full validity-interval history of each
attribute, finds phone numbers that several customers have held, triages
undecodable records under an error-rate limit, and reports on the log
itself (offsets, volumes, lateness) and on operational metrics.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark SQL expressions; the ``plans`` package wires them into jobs that read
tables from a folder, and the ``streaming`` package runs the same logic as
Structured Streaming queries.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
