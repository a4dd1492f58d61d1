"""healthmart: a Spark-native warehouse for health-insurance market data.

The library reads the regulator's raw deliveries (insurer registry, plan
catalogue, monthly enrolment counts and quarterly ledger balances), cleans
them into a star schema with stable surrogate keys, checks its quality and
computes market-share, loss-ratio and dashboard reports.  Every step is a
DataFrame transformation, so Catalyst and adaptive execution plan the work
and it scales with the cluster.
"""

__version__ = "0.1.0"

FOCUS_INSURER = "000300"
"""Registry code of the insurer that reports compare with the market."""
