"""Classifier training, scoring, comparison and persistence on Spark."""
