"""DataFrame operators of the product graph: edges, scores, catalog queries, search and sketches."""
