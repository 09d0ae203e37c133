"""cohortlens: device demographics analytics on Spark.

Turns phone, event and app logs into per-device features, fits multiclass
models of gender-and-age groups and blends their class probabilities. Every
job is a DataFrame plan over the input tables; see the README for the list.
"""

__version__ = "0.1.0"
