"""DataFrame transformations for the raw, stage and gold layers."""
