"""orderlens: purchase-order extraction, duplicate detection and scoring on Spark.

Every job is a plain function from DataFrames to a DataFrame, built from
Spark SQL built-in expressions so that Catalyst plans it and whole-stage
code generation runs it.  See the README for the list of jobs.
"""

from __future__ import annotations

__version__ = "0.1.0"
