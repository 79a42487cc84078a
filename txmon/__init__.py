"""Spark-native monitoring of changes in fund-trading behaviour.

The package turns a raw fund registry (transactions, holder and fund masters, fund rules, prices and exchange
rates) into a ledger valued in US dollars, segments holders by trading value and volume against their peers,
calibrates per-segment growth thresholds, and raises deduplicated, risk-tiered alerts. Every stage is a lazy
DataFrame transformation; the ``*_job`` functions in :mod:`txmon.plans` read the tables from a folder and run a
stage end to end.
"""

__all__ = ["config", "schemas"]
