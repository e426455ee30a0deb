"""Approximate metrics from bounded-size sketches, for when exact results are too expensive."""
