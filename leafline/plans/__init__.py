"""Restartable multi-step jobs that report invalid input and persist their results."""
