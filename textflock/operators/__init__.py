"""Operators: DataFrame -> DataFrame building blocks used by the jobs."""
