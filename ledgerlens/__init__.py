"""ledgerlens: cleaning, checking and analysing financial transaction data on Spark.

Every job is a composition of DataFrame operations, so Catalyst plans it and the
cluster runs it; nothing is collected to the driver except bounded samples and
single audit rows.
"""

__version__ = "0.3.0"
