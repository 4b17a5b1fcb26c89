"""Retail back-office analytics on Spark.

Reports, checkout jobs and table maintenance for a multi-merchant retail
platform, written as DataFrame operators that run for every merchant at once.
"""

__version__ = "0.1.0"
