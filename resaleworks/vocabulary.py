"""Allowed values for the categorical fields of listings and requests."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame

from resaleworks.runtime import collect_bounded

MAX_TERMS = 10_000

# Valid phone storage sizes in GB.
STORAGE_SIZES = (64, 128, 256, 512, 1024, 2048)

# The label on search result pages for the condition that the modeling table calls "Parts Only".
PARTS_ONLY_ALIAS = "For parts or not working"
PARTS_ONLY = "Parts Only"


@dataclass(frozen=True)
class Vocabulary:
    """The allowed terms for each field, in report display order."""

    condition: tuple[str, ...]
    model: tuple[str, ...]
    carrier_status: tuple[str, ...]
    storage_gb: tuple[int, ...]

    @classmethod
    def from_terms(cls, vocab_terms: DataFrame) -> Vocabulary:
        """Build a vocabulary from a DataFrame of (field_name, term, term_ord)."""
        rows = collect_bounded(vocab_terms, MAX_TERMS, "vocabulary terms")
        rows.sort(key=lambda row: (row.term_ord, row.term))
        names = [field.name for field in fields(cls)]
        return cls.from_lists(
            {n: [row.term for row in rows if row.field_name == n] for n in names}
        )

    @classmethod
    def from_lists(cls, terms: Mapping[str, Sequence]) -> Vocabulary:
        """Build a vocabulary from per-field term lists, as in a serving document's `vocab`."""
        return cls(
            condition=tuple(terms["condition"]),
            model=tuple(terms["model"]),
            carrier_status=tuple(terms["carrier_status"]),
            storage_gb=tuple(map(int, terms["storage_gb"])),
        )


# The terms used when no vocabulary table is given: conditions from worst to best, phone models
# from oldest to newest.
DEFAULT_VOCABULARY = Vocabulary(
    condition=(
        "Parts Only",
        "Pre-Owned",
        "Good - Refurbished",
        "Very Good - Refurbished",
        "Excellent - Refurbished",
        "Certified - Refurbished",
        "Refurbished",
        "Open Box",
        "New (Other)",
        "Brand New",
    ),
    model=(
        "8",
        "8 Plus",
        "X",
        "XR",
        "XS",
        "XS Max",
        "11",
        "11 Pro",
        "11 Pro Max",
        "12 Mini",
        "12",
        "12 Pro",
        "12 Pro Max",
        "13 Mini",
        "13",
        "13 Pro",
        "13 Pro Max",
        "14",
        "14 Plus",
        "14 Pro",
        "14 Pro Max",
        "15",
        "15 Plus",
        "15 Pro",
        "15 Pro Max",
        "16e",
        "16",
        "16 Plus",
        "16 Pro",
        "16 Pro Max",
        "17e",
        "17",
        "17 Pro",
        "17 Pro Max",
        "Air",
    ),
    carrier_status=("Locked", "Unlocked"),
    storage_gb=STORAGE_SIZES,
)
