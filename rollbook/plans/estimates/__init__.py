"""Approximate aggregations using mergeable sketches, with fixed memory per group regardless of group size."""
