"""Quality rules as a short-circuit cascade, in built-in expressions only.

A sample shows what each rule costs and which documents it rejects. The rules then run in the
order of rejections per cost, and a document that one rejects is spared the rest. Most rules
follow Rae et al. (2021), without those that suit English only.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resaleworks.llm.columns import let, named_struct, unique_column_name, with_fields

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Windows grow by doubling, from one word to two, four and eight.
WINDOW_DOUBLING_OFFSETS = (1, 2, 4)
REPEAT_WINDOW = 1 + sum(WINDOW_DOUBLING_OFFSETS)

Metrics = Mapping[str, Column]


class QualityRule(NamedTuple):
    """A reason to reject a document, as a condition on its `measures`. Null does not reject."""

    name: str
    rejects: Callable[[Metrics], Column]


class RuleProfile(NamedTuple):
    """What a sample showed: each rule's time, and how many documents each set of rules rejects."""

    nanoseconds: dict[str, int]
    rejections: dict[frozenset[str], int]


TOO_SHORT = QualityRule("too_short", lambda m: m["n_words"] < 20)
REPETITIVE = QualityRule(
    "repetitive", lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"]
)
DEFAULT_RULES = (
    TOO_SHORT,
    REPETITIVE,
    QualityRule("repeated_lines", lambda m: 2 * m["n_dup_lines"] > m["n_lines"]),
    QualityRule("symbols", lambda m: 10 * m["n_symbols"] > m["n_words"]),
    QualityRule("shouting", lambda m: 5 * m["n_capitals"] > 2 * m["word_chars"]),
    QualityRule("mostly_digits", lambda m: 2 * m["n_digits"] > m["word_chars"]),
    QualityRule(
        "word_length",
        lambda m: ~m["word_chars"].between(2 * m["n_words"], 15 * m["n_words"]),
    ),
    QualityRule("undecodable", lambda m: 100 * m["n_undecodable"] > m["word_chars"]),
    QualityRule("placeholder", lambda m: m["text"].rlike("[Ll]orem ipsum dolor")),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    report: Sequence[str] = (),
    sample_rows: int = 2000,
) -> DataFrame:
    """Add `kept`, `rejected_by` and the measures named in `report`.

    Reported measures are computed for every document, all others only if the cascade gets to a
    rule that needs them. About `sample_rows` documents decide the order of the rules. That can
    change the time taken, and which of several failed rules `rejected_by` names, but never `kept`.

    Null is the empty text: all of its measures are 0, and it is too short. A text of any length
    is measured whole, and none is shuffled. Every row stays, also a repeated one; columns named
    like a result are replaced, and no rows give no rows.
    """
    ordered = order_rules(rules, profile_rules(docs, rules, report, sample_rows))
    rows, known, working = _with_metrics(docs, report)
    # Coalesce stops at the first rule that gives its name.
    verdicts = [F.when(rule.rejects(known), rule.name) for rule in ordered]
    rows = with_fields(rows, named_struct(rejected_by=F.coalesce(*verdicts)))
    return with_fields(rows.drop(working), named_struct(kept=F.isnull("rejected_by")))


def profile_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule],
    report: Sequence[str] = (),
    sample_rows: int = 2000,
) -> RuleProfile:
    """Run every rule on a sample of all partitions, reading the executor's clock around each."""
    texts = docs.select("text")
    sample = texts.sample(min(1.0, sample_rows / max(texts.count(), 1)), seed=0)
    rows, known, _ = _with_metrics(sample, report)

    def clock() -> Column:
        return F.java_method(F.lit("java.lang.System"), F.lit("nanoTime")).cast(
            "bigint"
        )

    def timed(rule: QualityRule) -> Column:
        verdict = F.when(rule.rejects(known), rule.name)
        return let(
            clock(), lambda start: named_struct(name=verdict, took=clock() - start)
        )

    times = F.array(*[F.sum(F.col("runs")[at]["took"]) for at in range(len(rules))])
    outcomes = (
        rows.select(F.array(*map(timed, rules)).alias("runs"))
        .groupBy(F.array_compact("runs.name").alias("names"))
        .agg(F.count("*").alias("docs"), times.alias("times"))
        .collect()
    )
    return RuleProfile(
        {
            rule.name: sum(row.times[at] for row in outcomes)
            for at, rule in enumerate(rules)
        },
        {frozenset(row.names): row.docs for row in outcomes},
    )


def order_rules(rules: Sequence[QualityRule], trial: RuleProfile) -> list[QualityRule]:
    """Pick again and again the rule that rejects most of the remaining sample per unit of time.

    A rule gets no credit for documents that earlier ones reject. On a tie, the cheaper goes first.
    """
    waiting, remaining, ordered = list(rules), trial.rejections, []

    def worth(rule: QualityRule) -> tuple[float, int]:
        cost = max(trial.nanoseconds[rule.name], 1)
        return (
            sum(n for names, n in remaining.items() if rule.name in names) / cost,
            -cost,
        )

    while waiting:
        best = max(waiting, key=worth)
        waiting.remove(best)
        ordered.append(best)
        remaining = {
            names: n for names, n in remaining.items() if best.name not in names
        }
    return ordered


def build_quality_metrics(text: Column, words: Column) -> dict[str, Column]:
    """What rules can ask about a document: its `text`, its `words`, and these counts."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_digits": F.regexp_count(text, F.lit("[0-9]")),
        "n_undecodable": F.regexp_count(text, F.lit("\N{REPLACEMENT CHARACTER}")),
        "n_lines": F.size(lines),
        "n_dup_lines": let(
            lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
        ),
        "n_repeat_words": _count_repeated_words(words),
    }
    return {"text": text, "words": words} | {
        name: n.cast("bigint") for name, n in counts.items()
    }


def _with_metrics(
    docs: DataFrame, report: Sequence[str]
) -> tuple[DataFrame, Metrics, str]:
    """The documents with their words and reported measures, all measures, and the words' column."""
    text = F.coalesce("text", F.lit(""))
    working = unique_column_name(docs, "words")
    rows = with_fields(
        docs,
        named_struct(**{working: F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)}),
    )
    known = build_quality_metrics(text, F.col(working))
    if report:
        rows = with_fields(rows, named_struct(**{name: known[name] for name in report}))
    return rows, known | {name: F.col(name) for name in report}, working


def _count_repeated_words(words: Column) -> Column:
    """The number of words in windows that occur twice or more.

    Hashes show cheaply that most texts have no such window. In the others, the windows themselves
    are sorted, so a collision costs time but changes no count.
    """
    hashes = _combine_sliding_windows(
        F.transform(words, lambda word: F.xxhash64(word)), F.xxhash64
    )
    has_repeats = F.size(F.array_distinct(hashes)) <= F.size(words) - REPEAT_WINDOW
    windows = _combine_sliding_windows(
        words, lambda left, right: F.concat_ws(" ", left, right)
    )
    placed = F.transform(
        windows, lambda window, at: named_struct(window=window, start=at)
    )

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(entry: Column, at: Column) -> Column:
            return entry["window"].isin(
                *[F.get(ordered, at + step)["window"] for step in (-1, 1)]
            )

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        widths = F.transform(
            starts,
            lambda start, at: F.least(
                F.get(starts, at + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(widths, F.lit(0), lambda total, width: total + width)

    count = let(let(F.sort_array(placed), repeated_starts), covered)
    return (
        F.when(F.size(words) <= REPEAT_WINDOW, 0).when(has_repeats, count).otherwise(0)
    )


def _combine_sliding_windows(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Combine every `REPEAT_WINDOW` consecutive values, in a few linear passes."""

    def doubled(windows: Column, width: Column) -> Column:
        count = F.greatest(F.size(windows) - width, F.lit(0))
        halves = F.slice(windows, 1, count), F.slice(windows, width + 1, count)
        return F.zip_with(*halves, lambda left, right: combine(left, right))

    return F.aggregate(F.lit(list(WINDOW_DOUBLING_OFFSETS)), values, doubled)
