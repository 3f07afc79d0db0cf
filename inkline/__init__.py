"""inkline: citation-graph ranking and forum-topic ingestion as Spark jobs.

Two families of jobs share this package:

* citation graphs: bibliography dumps and edge lists become edge tables,
  two-hop neighbourhoods of requested papers are ranked with a
  tolerance-gated delta PageRank, titles and word-cloud weights are attached;
* forum topics: stored listing and topic pages are parsed, filtered,
  de-duplicated, numbered and ordered; documents are paired, stored,
  bucketed into 20-minute collections and their titles exported as streams.

Every job is a DataFrame plan; see ``inkline.plans`` for the end-to-end jobs
that take ``(spark, tables_dir)``.
"""

__all__ = ["session"]
