"""Unsupervised outlier detectors and the voting ensemble that combines them."""
