"""Review analytics on Spark.

Finds the unmet customer needs ("whitespace") in product reviews: it cleans
and deduplicates a raw review export, labels every review with keyword rules
(sentiment, complaint, desire and theme), builds a star schema and marts, and
derives the numbers a brand team looks at: ranked themes, product gaps,
monthly trends, competitor benchmarks, representative quotes and launch
briefs.  A second line of work turns fetched web pages into dated markdown
snapshots and catalog lines, from which listings, price ladders and catalog
gaps are read.

Every operator is a function from DataFrames to a DataFrame built from Spark's
own expressions, so Catalyst plans the whole chain and the work runs on the
executors.
"""

from whitespark.config import AnalysisConfig

__all__ = ["AnalysisConfig"]
