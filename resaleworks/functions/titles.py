"""Extract phone attributes from listing titles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from resaleworks.functions.text import (
    SPACE,
    WHITE_SPACE,
    WORD_END,
    WORD_START,
    ascii_lower,
    extract_group,
    contains_any,
    contains_pattern,
    contains_word,
)
from resaleworks.runtime import nested_literal
from resaleworks.vocabulary import STORAGE_SIZES

BRAND = "iphone"

# Keywords indicating that a listing is not a single intact phone.
ACCESSORY_WORDS = (
    "case",
    "cover",
    "screen protector",
    "protector",
    "lens",
    "charger",
    "cable",
    "box only",
    "empty box",
    "back glass",
    "housing",
    "bezel",
    "digitizer",
    "battery",
)
DAMAGE_FRAGMENTS = ("crack", "broken", "no face id", "no faceid")
LOT_WORDS = ("lot", "bulk", "wholesale")
LOT_UNITS = ("pcs", "units", "pieces")

# Model name components. List each suffix before any of its prefixes so the longest one matches.
MODEL_BASES = (
    "Air",
    "XS",
    "XR",
    "X",
    "8",
    *(f"{n}{e}" for n in range(11, 18) for e in ("", "e")),
)
MODEL_SUFFIXES = ("Pro Max", "Pro", "Plus", "Max", "Mini")

_OPTIONAL_SPACE = f"{SPACE}*+"
_MODEL_MENTION_PATTERN = (
    f"(?i)(?:{BRAND}|/){_OPTIONAL_SPACE}((?:{'|'.join(MODEL_BASES)})(?![a-z0-9])"
    f"(?:[{SPACE}-]*+(?:{'|'.join(MODEL_SUFFIXES).replace(' ', _OPTIONAL_SPACE)}))?)"
)
_MODEL_BY_SPELLING = {
    f"{base}{suffix}".replace(" ", "").lower(): f"{base} {suffix}".strip()
    for base in MODEL_BASES
    for suffix in ("", *MODEL_SUFFIXES)
}

_PERCENTAGE_PATTERN = f"[0-9]{{2,3}}{_OPTIONAL_SPACE}%"
_BATTERY_MENTION_PATTERN = (
    f"(?i){_PERCENTAGE_PATTERN}{_OPTIONAL_SPACE}(?:battery|(?:batt|bh){WORD_END})"
    f"|batt(?:ery)?{_OPTIONAL_SPACE}(?:health{_OPTIONAL_SPACE})?(?:[:-]{_OPTIONAL_SPACE})?{_PERCENTAGE_PATTERN}"
)


def mentions_brand(title: Column) -> Column:
    """Check whether the title mentions the brand, since searches also return other brands."""
    return contains_pattern(title, BRAND)


def is_accessory(title: Column) -> Column:
    """Check whether the title mentions an accessory or a spare part."""
    return contains_word(title, *ACCESSORY_WORDS)


def is_damaged(title: Column) -> Column:
    """Check whether the title contains a damage keyword as a substring."""
    return contains_any(title, *DAMAGE_FRAGMENTS)


def is_lot(title: Column) -> Column:
    """Check whether the listing is a multi-device lot, whose price is not a unit price."""
    quantity_pattern = f"(?=[0-9]){WORD_START}[0-9]++{_OPTIONAL_SPACE}(?:{'|'.join(LOT_UNITS)}){WORD_END}"
    return contains_word(title, *LOT_WORDS) | contains_pattern(title, quantity_pattern)


def extract_model_mentions(title: Column) -> Column:
    """Extract distinct normalized model mentions such as '13promax'; empty for a null title."""
    mentions = F.concat_ws(
        ",", F.regexp_extract_all(title, F.lit(_MODEL_MENTION_PATTERN))
    )
    normalized = F.split(ascii_lower(mentions, dropping=WHITE_SPACE + "-"), ",")
    return F.array_except(normalized, F.array(F.lit("")))


def resolve_single_model(mentions: Column) -> Column:
    """Map `extract_model_mentions` output to a canonical name; null for zero or multiple models."""
    canonical_names = nested_literal(_MODEL_BY_SPELLING, "map<string, string>")
    return F.try_element_at(canonical_names, F.array_join(mentions, ","))


def model_family(model: Column) -> Column:
    """Return the first word of a model name, e.g. '13' for '13 Pro Max'."""
    return extract_group(model, f"([^{SPACE}]+)")


def storage_gb(title: Column) -> Column:
    """Extract the smallest valid storage size, as multi-variant listings show the lowest price."""

    def extract_min_gb(unit: str, gb_per_unit: int) -> Column:
        sizes = "|".join(
            str(size // gb_per_unit)
            for size in STORAGE_SIZES
            if size % gb_per_unit == 0
        )
        pattern = f"(?i)(?=[0-9])(?<![0-9])0*+({sizes}){_OPTIONAL_SPACE}{unit}"
        matches = F.regexp_extract_all(title, F.lit(pattern))
        return F.array_min(matches.cast("array<int>")) * float(gb_per_unit)

    return F.least(extract_min_gb("GB", 1), extract_min_gb("TB", 1024))


def carrier_status(title: Column) -> Column:
    """Return 'Unlocked' if stated, else 'Locked', as sellers would not omit this selling point."""
    return F.when(contains_word(title, "unlocked"), "Unlocked").otherwise("Locked")


def sealed(title: Column) -> Column:
    """Return 1 if the title contains the word 'sealed', else 0."""
    return contains_word(title, "sealed").cast("int")


def battery_health_pct(title: Column) -> Column:
    """Extract the first battery percentage in the title; null unless it is between 50 and 100."""
    mention = F.regexp_extract(title, _BATTERY_MENTION_PATTERN, 0)
    return extract_group(mention, "^[^0-9]*(0?[5-9][0-9]|100)(?![0-9])").cast("double")
