"""Fantasy-league analytics on Spark.

Landed game-service responses become typed season tables partitioned by
gameweek, and league reports are computed from them as DataFrame jobs,
in batch or incrementally as gameweeks finish.  See ``jobs`` for one
entry point per query.
"""
