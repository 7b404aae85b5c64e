"""Spark jobs for police incident deliveries.

Monthly deliveries arrive as archives of month folders holding street and
outcomes CSV files. This package validates the deliveries, stages cleaned
incident and outcome rows, joins incidents to their outcomes, removes duplicate
rows and publishes count-and-share statistics, with profiling, data-quality,
streaming and export jobs around that core.

Every function takes and returns Spark DataFrames, or runs a job on a session
that the caller passes in. Nothing here creates a session on import.
"""

__version__ = "0.1.0"
