"""DataFrame operators: relational building blocks, graph walks, delta PageRank, forum topic steps and word-cloud data."""
