"""paddock: race-results analytics on Spark.

Flatten raw results, lap and telemetry feeds into tables, clean and validate
them, compute standings and leakage-free point-in-time features, and train,
evaluate and explain models that rank each race's entrants, all as
DataFrame -> DataFrame jobs.
"""
