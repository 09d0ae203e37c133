"""Feature preparation, learners, validation and metrics, all as Spark jobs."""
