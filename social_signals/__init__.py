"""Spark-native social listening: flatten landed posts and chat, load them
idempotently, enrich them with language, translations and sentiment, and
derive hashtag, term, reaction and activity datasets.

Every operator is a ``DataFrame -> DataFrame`` function; the jobs in
``social_signals.plans`` compose them over a folder of input tables.
"""

__version__ = "0.1.0"
