"""Estimates with error bounds, based on mergeable sketches and resampling."""
