"""Batch jobs composed from the operators: train, select, score, serve, evaluate and explain."""
