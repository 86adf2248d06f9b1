"""textflock: online clustering of text streams on Apache Spark.

The library cleans a labelled corpus and publishes it as messages, reads
messages back as a stream, embeds and normalizes them, folds the vectors
into threshold-bounded clusters (BIRCH cluster features) per key or over
one large corpus, keeps cluster ids stable as clusters grow and merge, and
derives a change feed of the clusters that changed.

Every job is a DataFrame -> DataFrame function.  Python runs only inside
Arrow-batched kernels (the encoder and the order-dependent clustering
fold); everything else is Spark SQL expressions, joins and aggregates.
"""

__version__ = "0.1.0"
