"""Overdraft credit-risk analytics on Spark.

Stitches limit histories into validity intervals, finds each customer's first
default across collections, write-off, arrears, insolvency and credit-bureau
events, and builds the credit conversion factor (CCF) training set with its
reports. Every step is a DataFrame transformation planned by Spark.
"""

__version__ = "0.1.0"
