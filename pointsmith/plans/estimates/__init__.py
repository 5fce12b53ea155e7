"""Approximate metrics from fixed-size, mergeable sketches, for when exact results are not needed."""
