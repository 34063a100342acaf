"""Column expressions for annotations: damage predictions, clinical significance and impact."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    arrays_overlap,
    col,
    expr,
    get,
    lit,
    nullifzero,
    regexp_replace,
    split,
    substring_index,
    try_divide,
)

from genosieve.functions.text import to_number

# Recognized ClinVar significance terms, matched exactly.
PATHOGENIC_TERMS = ("Pathogenic", "Likely_pathogenic")
BENIGN_TERMS = ("Benign", "Likely_benign")
# Prefix of the disease-causing HGMD classes (DM and DM?).
DISEASE_CAUSING_PREFIX = "DM"
# Predicted impacts, from most to least severe.
IMPACTS = ("HIGH", "MODERATE", "LOW", "MODIFIER")


def is_canonical() -> Column:
    """Check whether a consequence is on the canonical transcript. The flag may be a boolean or a string."""
    return expr("original_canonical = 'true'")


def damage_ratio(votes: Column | str) -> Column:
    """Parse a "damaging_total" vote count into a ratio; null if either part is non-numeric or the total is 0."""
    parts = split(votes, "_")
    return try_divide(to_number(get(parts, 0)), to_number(get(parts, 1)))


def has_significance(terms: Sequence[str]) -> Column:
    """Check whether any element of `clin_sig` exactly matches one of `terms`; never null."""
    return arrays_overlap("clin_sig", lit(list(terms))).eqNullSafe(True)


def is_pathogenic() -> Column:
    """Check whether a ClinVar assertion is pathogenic or likely pathogenic; never null."""
    return has_significance(PATHOGENIC_TERMS)


def is_disease_causing() -> Column:
    """Check whether an HGMD row has a disease-causing variant class."""
    return col("variant_class").startswith(DISEASE_CAUSING_PREFIX)


def first_gene(geneinfo: Column | str) -> Column:
    """Extract the first gene symbol from "GENE:id|GENE:id"."""
    return substring_index(substring_index(geneinfo, "|", 1), ":", 1)


def all_genes(geneinfo: Column | str) -> Column:
    """Extract all gene symbols from "GENE:id|GENE:id", preserving order."""
    return split(regexp_replace(geneinfo, r":[^|]*", ""), r"\|")


def impact_rank(impact: Column) -> Column:
    """Rank an impact from 1 (HIGH, most severe) to 4 (MODIFIER); null for unrecognized values."""
    return nullifzero(array_position(lit(list(IMPACTS)), impact)).cast("int")


def impact_name(rank: Column) -> Column:
    """Return the impact name for a rank. Inverse of `impact_rank`."""
    return get(lit(list(IMPACTS)), rank - 1)
