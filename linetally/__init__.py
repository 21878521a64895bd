"""linetally: counting, sorting and ranking of text lines on Spark.

Jobs read line tables (or text files), parse them with built-in column
expressions, and count, invert, sort and rank the results with partially
aggregated, range-sorted DataFrame plans.  See the README for the job list.
"""

__version__ = "0.1.0"
