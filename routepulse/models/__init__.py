"""Prediction and clustering models trained on staged positions."""
