"""Regression, classification, tuning and persistence on MLlib."""
