"""Replaces PII with keyed, format-preserving pseudonyms, using only built-in Spark expressions.

Each valid value is encoded as a sequence of mixed-radix digits and permuted by a Feistel network.
Equal values therefore get the same pseudonym in every document without a lookup table or shuffle,
distinct values never collide, and anyone with the secret can reverse the mapping.
"""

import warnings
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from resaleworks.llm.columns import let, named_struct, with_fields
from resaleworks.llm.personal_formats import (
    PII_FORMATS,
    PII_PREFILTER_PATTERN,
    PiiFormat,
    replace_matches,
)

FEISTEL_ROUNDS = 10
SECRET_CONF = "spark.resaleworks.pseudonyms.secret"
# This value is public, so anyone can reverse pseudonyms generated with it.
DEMO_SECRET = "for trials only"


def pseudonymise(
    docs: DataFrame, secret: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Pseudonymise the PII in `text`, and add `n_pii` and `pii_kinds` (in order of appearance).

    Pseudonyms preserve the length, separators and validity of the original value. Matches that
    fail validation, such as a card number with a wrong check digit, are left unchanged, as is all
    other text. Null text stays null and has no matches. Texts are scanned in full at any length.
    All rows are preserved, including duplicates. Existing columns with the same name as an output
    column are overwritten, and empty input gives empty output.

    The secret is a query literal, so it appears in plans and event logs. Treat them as secret too.
    """
    return with_fields(
        docs,
        _replace_pii(F.col("text"), formats, _build_feistel_permutation(secret, +1)),
    )


def reidentify(
    docs: DataFrame, secret: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Reverse `pseudonymise`, given the same secret and formats."""
    return with_fields(
        docs,
        _replace_pii(F.col("text"), formats, _build_feistel_permutation(secret, -1)),
    )


def get_session_secret(spark: SparkSession) -> str:
    """Return the secret configured in `SECRET_CONF`, or warn and fall back to `DEMO_SECRET`."""
    secret = spark.conf.get(SECRET_CONF, None)
    if secret is None:
        warnings.warn(
            f"Set {SECRET_CONF}, or anyone can undo the pseudonyms.", stacklevel=2
        )
        return DEMO_SECRET
    return secret


def _build_feistel_permutation(
    secret: str, direction: int
) -> Callable[[Column, Column], Column]:
    """Build a Feistel network that maps a PII kind and its (digit, radix) pairs to new digits.

    The even and odd positions form the two halves. Each round shifts one half by a keyed hash of
    the other, so running the rounds in reverse with the opposite sign inverts the permutation.
    """
    if not secret:
        raise ValueError("Pseudonyms need a secret.")

    def permute(kind: Column, encoded: Column) -> Column:
        def apply_round(digits: Column, round_index: Column) -> Column:
            def shift_digit(round_hash: Column, digit: Column, i: Column) -> Column:
                offset = F.conv(
                    F.substring(F.sha2(F.concat_ws("|", round_hash, i), 256), 1, 15),
                    16,
                    10,
                )
                shifted = F.pmod(
                    digit + direction * offset.cast("bigint"), encoded[i]["radix"]
                )
                return F.when(i % 2 == round_index % 2, shifted.cast("int")).otherwise(
                    digit
                )

            other_half = F.filter(digits, lambda _, i: i % 2 != round_index % 2).cast(
                "array<string>"
            )
            return let(
                F.sha2(
                    F.concat_ws("|", F.lit(secret), kind, round_index, other_half), 256
                ),
                lambda round_hash: F.transform(
                    digits, lambda digit, i: shift_digit(round_hash, digit, i)
                ),
            )

        rounds = list(range(FEISTEL_ROUNDS))[::direction]
        return F.aggregate(F.lit(rounds), encoded["digit"], apply_round)

    return permute


def _replace_pii(
    text: Column,
    formats: Sequence[PiiFormat],
    permute: Callable[[Column, Column], Column],
) -> Column:
    """Return a struct of the text with valid PII values permuted, their count and their kinds."""
    candidate_pattern = "|".join(
        f"{fmt.before}(?:{fmt.shape}){fmt.after}" for fmt in formats
    )

    def dispatch_by_format(
        format_index: Column, build_expr: Callable[[PiiFormat], Column]
    ) -> Column:
        return F.coalesce(
            *[
                F.when(format_index == i, build_expr(fmt))
                for i, fmt in enumerate(formats)
            ]
        )

    def replace_if_valid(value: Column, format_index: Column) -> Column:
        kind = F.lit([fmt.kind for fmt in formats])[format_index]
        digits = let(
            dispatch_by_format(format_index, lambda fmt: fmt.read(value)),
            lambda encoded: permute(kind, encoded),
        )
        new_value = let(
            digits,
            lambda d: dispatch_by_format(format_index, lambda fmt: fmt.write(value, d)),
        )
        is_valid = dispatch_by_format(format_index, lambda fmt: fmt.is_valid(value))
        unchanged = named_struct(text=value, kind=F.lit(None).cast("string"))
        return F.when(is_valid, named_struct(text=new_value, kind=kind)).otherwise(
            unchanged
        )

    def build_replacement(value: Column) -> Column:
        format_matches = [
            F.when(value.rlike(f"^(?:{fmt.shape})$"), i)
            for i, fmt in enumerate(formats)
        ]
        return let(
            F.coalesce(*format_matches),
            lambda format_index: replace_if_valid(value, format_index),
        )

    def rewrite_line(line: Column) -> Column:
        rewritten = let(
            F.transform(
                F.regexp_extract_all(line, F.lit(candidate_pattern), 0),
                build_replacement,
            ),
            lambda replacements: named_struct(
                text=replace_matches(line, candidate_pattern, replacements["text"]),
                kinds=replacements["kind"],
            ),
        )
        unchanged = named_struct(text=line, kinds=F.array().cast("array<string>"))
        return F.when(line.rlike(PII_PREFILTER_PATTERN), rewritten).otherwise(unchanged)

    def combine_lines(lines: Column) -> Column:
        kinds = F.filter(F.flatten(lines["kinds"]), lambda kind: kind.isNotNull())
        full_text = F.when(text.isNotNull(), F.array_join(lines["text"], "\n"))
        return named_struct(
            text=full_text, n_pii=F.size(kinds).cast("bigint"), pii_kinds=kinds
        )

    return let(
        F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), rewrite_line),
        combine_lines,
    )
