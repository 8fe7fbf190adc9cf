"""pitwall: motor-race lap analytics on Spark.

Landed lap text is typed (staging), enriched with flags and race windows,
and aggregated into driver pace, tyre stints and race summaries, with data
quality checks, incremental refreshes, upserts and streaming jobs. Every
operator is a DataFrame-to-DataFrame function; ``pitwall.plans.jobs`` runs
them over a warehouse folder.
"""

__version__ = "0.1.0"
