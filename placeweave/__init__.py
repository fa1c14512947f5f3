"""placeweave: reconcile place names across housing, income and job-seeker data on Spark.

The package turns raw portal snapshots, census-tract income lines and open-data
API responses into formatted tables keyed by normalised place names, reconciles
those names to shared place IDs through crosswalks, and publishes enriched
tables and audits. Every operator is a DataFrame -> DataFrame (or Column ->
Column) function built from Spark SQL expressions.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
