"""Graph algorithms implemented as iterative joins and aggregations over node and edge tables."""
