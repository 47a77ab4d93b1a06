"""Agro-climate analytics on Spark: rain, vegetation, climate indices and crops as DataFrame jobs."""
