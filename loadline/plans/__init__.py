"""Pipelines and jobs: operators bound to the usage tables."""
