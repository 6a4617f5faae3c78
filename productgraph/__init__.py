"""productgraph: product-catalog and co-purchase graph analytics on Spark DataFrames.

The package ingests catalog dumps and co-purchase edge lists, builds a typed
product graph, scores products and reviewers, answers catalog browse, detail,
reviewer and trending queries, and runs fuzzy and vector search over whole
tables of requests.  Every operator is a function from DataFrames to a
DataFrame; the ``plans`` package wires them to table directories.
"""

__all__ = ["session", "schemas"]
