"""Reusable DataFrame operators: ranking, folds and record-stream cuts."""
