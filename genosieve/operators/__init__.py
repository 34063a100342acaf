"""DataFrame transformations: the variant filter and the skew-resistant operators shared across jobs."""
