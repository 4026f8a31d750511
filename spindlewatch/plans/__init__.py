"""Batch processing: reports that take DataFrames, and jobs that take storage locations."""
