"""Models trained on warehouse data. Both training and scoring run as Spark jobs."""
