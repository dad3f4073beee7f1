"""Fit, tune and evaluate rating prediction models."""
