"""Listing collection and picture search on Spark.

The package turns crawled web pages into rental listings, moves them
through files and a message feed, keeps a vector index and a picture
store up to date from that feed, and answers picture-similarity
searches for many probes at once.  Every job is a DataFrame plan; Python
runs inside tasks only to parse HTML, call an image codec or score a
block of vectors with NumPy.
"""

__version__ = "0.1.0"
