"""Table transformations, reports, checks, loads and models over the delivery feed."""
