"""Load, transform and analyze visitor-card swipes with Apache Spark.

A *swipe* is a single use of a card at a *POI* (point of interest). See the README for an overview.
"""

__version__ = "0.1.0"
