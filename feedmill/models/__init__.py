"""Modelling jobs: todo completion scoring, user segmentation and expected revenue ranges."""
