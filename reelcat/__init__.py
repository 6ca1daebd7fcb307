"""reelcat: Spark jobs for a ranked film catalogue and its short comments.

The package turns captured web pages and stored crawl rows into cleaned,
keyed tables and then into the result tables of a catalogue dashboard:
leaderboards, distributions, data-quality profiles, search results, poster
bookkeeping, term counts and sentiment summaries.  Every job is a function
from DataFrames to DataFrames so that Catalyst plans the whole chain.

Modules
-------
functions   column expressions (text normalisation, numbers, credit lines, ...)
sources     typed table scans, CSV/JSON exports, HTML page parsing
operators   table-level jobs (cleaning, statistics, rankings, quality, ...)
plans       end-to-end jobs that read a table folder and return a DataFrame
streaming   Structured Streaming jobs over tagged crawl items
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
