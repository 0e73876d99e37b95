"""Statistical models that are fitted on Spark and score their input rows."""
