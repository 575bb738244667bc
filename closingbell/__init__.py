"""closingbell: end-of-day equity analytics on Apache Spark.

Raw daily exchange price files are normalised into one clean bar per symbol
and session, rolled up into weekly and monthly bars, turned into trailing
returns and risk measures, and summarised into market-wide dashboards. Every
operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst plans, prunes and distributes the work.
"""

__version__ = "0.1.0"
