"""ballotwise: Spark-native campaign-finance analytics.

Cleans contribution filings and ballot results, links them by fuzzy
candidate name, derives per-candidate race features, trains and scores
vote-share models, and ranks the candidates for whom extra money is
predicted to matter most in a top-two primary.

Every operator is a function from DataFrames to a DataFrame; jobs in
:mod:`ballotwise.plans` compose them into lazy Spark plans.
"""

__version__ = "0.1.0"
