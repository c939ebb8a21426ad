"""Cross-channel advertising analytics on Spark.

Turns raw Facebook, Google and LinkedIn Ads tables, as a connector sync lands them for many
clients, into daily channel reports and one cross-channel table, and keeps them current.
"""

__version__ = "0.1.0"
