"""papertrail: literature, protein-annotation, genome-assembly and link-harvest analytics on Spark.

Every operator is a function from DataFrames to DataFrames. Operators never
create a session and never collect data to the driver; the job functions in
``papertrail.plans`` read the raw tables from a folder and chain operators,
``papertrail.sources`` reads and writes the files the work starts and ends
with, and ``papertrail.streaming`` runs the continuous jobs. ``python -m
papertrail`` lists and runs the jobs from the command line.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
