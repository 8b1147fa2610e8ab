"""duet: Spark-native analytics for paired-interaction (speed-dating) data.

Raw scorecards in which two parties rate each other are ingested and repaired,
joined to their reverse scorecards, rolled up to one row per participant,
profiled, cleaned by a per-column policy, and modelled with least squares,
recursive feature elimination and boosted trees. Every operator is a
DataFrame -> DataFrame function or a Spark ML estimator; the driver only ever
sees feature-sized matrices.
"""

__all__ = ["schema", "session"]
