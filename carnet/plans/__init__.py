"""Whole jobs over the contact base, each taking ``(spark, root)`` where ``root`` holds the tables."""
