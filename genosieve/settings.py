"""Thresholds and options for variant filtering."""

from collections.abc import Iterable
from dataclasses import dataclass

from genosieve.errors import SettingsError
from genosieve.schema import GNOMAD_FREQUENCY

KNOWN_SOURCES = ("clinvar", "hgmd")


def parse_known_sources(names: str | Iterable[str]) -> tuple[str, ...]:
    """Parse case-insensitive source names from an iterable or a delimited string such as "ClinVar HGMD"."""
    text = names if isinstance(names, str) else " ".join(names)
    requested = set(text.replace(",", " ").lower().split())
    unknown = sorted(requested.difference(KNOWN_SOURCES))
    if unknown:
        raise SettingsError(
            f"unknown known-variant source(s) {unknown}; choose from {list(KNOWN_SOURCES)}"
        )
    return tuple(name for name in KNOWN_SOURCES if name in requested)


@dataclass(frozen=True)
class FilterSettings:
    """Criteria for classifying variants as carried, rare, damaging or known pathogenic.

    Attributes:
        max_frequency: a variant is rare if its population frequency is strictly below this threshold.
        min_damage, max_damage: inclusive bounds on the fraction of predictors that classify a variant as damaging.
        min_fraction: the minimum variant allele fraction for a carried variant; calls above `1 - min_fraction`
            are homozygous.
        known_sources: the databases whose pathogenic entries are kept regardless of frequency and predicted damage.
        frequency_columns: the record columns whose maximum is used as the population frequency.
    """

    max_frequency: float = 0.0001
    min_damage: float = 0.5
    max_damage: float = 1.0
    min_fraction: float = 0.2
    known_sources: tuple[str, ...] = KNOWN_SOURCES
    frequency_columns: tuple[str, ...] = (GNOMAD_FREQUENCY,)

    def __post_init__(self) -> None:
        object.__setattr__(
            self, "known_sources", parse_known_sources(self.known_sources)
        )
        object.__setattr__(self, "frequency_columns", tuple(self.frequency_columns))
        if not self.max_frequency >= 0:
            raise SettingsError(
                f"max_frequency must be 0 or more, got {self.max_frequency}"
            )
        if not self.min_damage <= self.max_damage:
            raise SettingsError(
                f"min_damage {self.min_damage} must not exceed max_damage {self.max_damage}"
            )
        if not 0 <= self.min_fraction <= 1:
            raise SettingsError(
                f"min_fraction must lie between 0 and 1, got {self.min_fraction}"
            )
        if not self.frequency_columns:
            raise SettingsError("frequency_columns must name at least one column")


DEFAULT_SETTINGS = FilterSettings()
