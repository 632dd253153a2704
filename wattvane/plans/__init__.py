"""Batch jobs and the transformations they share with the streaming jobs."""
