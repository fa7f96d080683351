"""Forecasts, classifiers and other models trained on the stored tables."""
