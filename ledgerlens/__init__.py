"""Credit-union analytics on Spark.

Reports over core-banking extracts (members, accounts, cards, loans, member
postings and the general ledger) for many institutions at once.  Each report
is a function from DataFrames to a lazy DataFrame with an explicit reporting
date and decimal money, built from Spark's own operators.
"""

from .config import DEFAULT, ReportConfig

__all__ = ["DEFAULT", "ReportConfig"]
