"""chronolink: temporal link-graph analytics for versioned wiki pages on Spark.

The library turns a wiki's revision history into one snapshot of the wiki per
year, resolves the links between pages of each snapshot into a directed
multigraph, scores every link by the text and link similarity of its two
pages, ranks pages per year with PageRank, and writes reports and graph
exports.  Every step is a DataFrame -> DataFrame function built from Spark's
own expressions, so Catalyst plans and distributes all of the work.
"""

__version__ = "0.1.0"
