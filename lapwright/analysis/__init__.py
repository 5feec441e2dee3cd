"""Exploratory analysis of the master table. Each function takes cleaned laps and returns one DataFrame."""
