"""Select common autosomal variants as ancestry markers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from genosieve.analyses.cohort import get_variant_copies
from genosieve.functions.variants import is_autosomal, variant_hash
from genosieve.operators.joins import skew_join
from genosieve.storage.working import materialize


@dataclass(frozen=True)
class MarkerPanel:
    """A sparse matrix of the cohort's marker genotypes.

    Attributes:
        markers: each `marker` (a 64-bit hash of the variant) with its `allele_frequency`.
        genotypes: the non-zero entries, with `biospecimen_id`, `marker`, `allele_frequency` and `copies`.
        cohort_size: the number of biospecimens, including those that carry no markers.
    """

    markers: DataFrame
    genotypes: DataFrame
    cohort_size: int

    @classmethod
    def of(
        cls, carrier_calls: DataFrame, cohort_size: int, min_frequency: float = 0.05
    ) -> "MarkerPanel":
        """Build a panel of autosomal variants with a cohort minor allele frequency of at least `min_frequency`."""
        autosomal = get_variant_copies(carrier_calls.filter(is_autosomal()))
        copies = materialize(
            autosomal.select("biospecimen_id", variant_hash().alias("marker"), "copies")
        )
        frequencies = copies.groupBy("marker").agg(
            try_divide(F.sum("copies"), lit(2 * cohort_size)).alias("allele_frequency")
        )
        markers = materialize(
            frequencies.filter(
                col("allele_frequency").between(min_frequency, 1 - min_frequency)
            )
        )
        return cls(markers, skew_join(copies, markers, ["marker"]), cohort_size)
