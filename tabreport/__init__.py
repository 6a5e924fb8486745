"""Spark jobs that clean delivered sales and customer tables and turn them into reports.

The package reads raw text tables and uploaded files, parses numbers, booleans
and dates written in English or Spanish conventions, quarantines or imputes
invalid dates, repairs missing revenue, validates and de-duplicates rows,
profiles every column and computes category, region and product summaries.

Every operator is a plain function over Spark DataFrames (or Columns), so the
work is planned by Catalyst and runs on the executors.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
