"""Readers and writers of the job's tables."""
