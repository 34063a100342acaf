"""Analyses implemented as DataFrame transformations.

Argument naming conventions: `records` holds VCF records, `carried` is the output of
`operators.calls.carried_calls`, and `deleterious` is the output of `operators.filtering.filter_variants`.
"""
