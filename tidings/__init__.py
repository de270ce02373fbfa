"""Offline data side of a news and short-video recommender, built on Spark.

The package turns crawled and partner articles into an enriched document
store, finds related articles and near-copy clusters, learns topics,
embeddings and tags, builds scored serving indexes, turns exposure and click
logs into click-model training data and boosted trees, and checks the
freshness and volume of its own datasets.

Every operator is a function from DataFrames to DataFrames.  Jobs that write
(store upserts, index snapshots, dictionaries, streams) live in
``tidings.plans`` and ``tidings.streaming``.
"""

__version__ = "0.1.0"
