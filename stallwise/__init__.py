"""Survey analytics and inventory planning for campus vendors, on Spark.

The package turns two surveys, a vendor registry, budget-plan requests and a
stock-count log into demand scores, supply gaps, restock alerts, stocking
recommendations and greedy budget allocations -- for every vendor and every
plan in one distributed job.

Layout:
    sources/    table readers with fixed schemas, CSV and JSON readers, writers
    functions/  column expressions (scrubbing, rounding, title case, rules, matching)
    operators/  DataFrame -> DataFrame building blocks per domain
    plans/      jobs that read a data folder and return one result each
    streaming/  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
