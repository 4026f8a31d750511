"""Readers and writers for CSV exports, readings, messages, the prediction log and models."""
