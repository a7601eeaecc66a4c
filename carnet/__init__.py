"""carnet: a Spark-native toolkit for maintaining a large e-mail contact base.

It imports messy delimited contact lists, ingests daily feedback feeds, consolidates
identities, screens addresses and exports enriched lists, all as DataFrame jobs.
"""

__version__ = "0.1.0"
