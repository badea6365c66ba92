"""Retail and warehouse sales analytics on Spark.

Sales arrive as CSV extracts, typed tables, streaming postings and restatements. The subpackages
load and clean them, compute exact reports, keep stored tables up to date and fit a few models.
"""
