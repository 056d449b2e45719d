"""Batch jobs that read and publish workspace tables."""
