"""Lap-time models: dataset preparation, feature encoding, training and evaluation."""
