"""Approximate queries using sketches and sampling, for when exact results are not required."""
