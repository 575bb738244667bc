"""Document quality from many weak rules instead of one strict list.

Each rule looks at one measure of a text and votes for good, for bad, or
abstains; a measure far beyond the limit is a vote for glaringly bad. No rule
is trusted as it stands: expectation-maximisation estimates from all documents
how accurate each rule is and how common good documents are. A document's
votes then give the probability that it is good, so one rule that errs does
not cost a clean document.

Everything runs as DataFrame expressions. Documents with the same votes are
alike, so the estimation works on one count for every combination of votes,
not on the documents.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closingbell.session import checkpoint_root

BLANK = r"[\x20\x09-\x0D]"
WINDOW = 8  # words
GOOD, BAD, GLARING = 1, -1, -2
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_echoes", "n_lines",
            "n_table_bars"]


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once, also where ``use`` reads it for every element of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _words_in(windows: Column) -> Column:
    """Number of words covered by the windows that occur more than once."""
    def repeated(ordered: Column) -> Column:
        same = lambda w, i: w["hash"].eqNullSafe(F.get(ordered, i)["hash"])
        return F.filter(ordered, lambda w, i: same(w, i - 1) | same(w, i + 1))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda at, i: F.least(F.lit(WINDOW), F.get(starts, i + 1) - at))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    placed = F.transform(windows, lambda w, i: F.struct(w.alias("hash"), i.alias("at")))
    return _bind(F.array_sort(placed),
                 lambda ordered: _bind(F.array_sort(F.transform(repeated(ordered), lambda w: w["at"])), covered))


def repeated_words(words: Column) -> Column:
    """Number of words inside 8-word windows that occur twice or more in the text, all occurrences counted."""
    def windows(hashes: Column, size: int) -> Column:
        """Hashes of every run of ``size`` words, put together from runs of half the size."""
        if size == 1:
            return hashes
        return _bind(windows(hashes, size // 2),
                     lambda half: F.transform(half, lambda h, i: F.xxhash64(h, F.get(half, i + size // 2))))

    counted = _bind(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: _bind(
        F.slice(windows(hashes, WINDOW), 1, F.size(hashes) - WINDOW + 1),  # the last runs are shorter
        lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), _words_in(w)).otherwise(0)))
    return F.when(F.size(words) > WINDOW, counted).otherwise(0)


def measured(documents: DataFrame, text: str = "text", into: str = "measures") -> DataFrame:
    """``documents`` with a struct of the text's measures; a null text has no words."""
    words = "_words_of_text"
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    table_rows = F.filter(lines, lambda line: line.rlike(r"^\s*\|.*\|\s*$"))
    values = [
        F.size(words), F.length(F.array_join(words, "")),
        F.length(whole) - F.length(F.regexp_replace(whole, r"[#*$%&|<>]", "")),
        _bind(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept))),
        repeated_words(F.col(words)),
        F.length(whole) - F.length(F.regexp_replace(whole, r"\p{Lu}", "")),
        F.size(F.filter(words, lambda w, i: w == F.get(words, i - 1))),
        F.size(lines),
        F.when(whole.contains("|"), F.length(F.regexp_replace(F.array_join(table_rows, ""), "[^|]", ""))).otherwise(0),
    ]
    return (documents.withColumn(words, F.array_remove(F.split(whole, BLANK), ""))
            .withColumn(into, F.struct(*[value.cast("long").alias(name) for name, value in zip(MEASURES, values)]))
            .drop(words))


def votes(measures: Column) -> Column:
    """One vote per rule: 1 for good, -1 for bad, -2 for glaringly bad, 0 to abstain."""
    def rule(good: Column, bad: Column, glaring: Column = F.lit(False)) -> Column:
        return F.when(glaring, GLARING).when(bad, BAD).when(good, GOOD).otherwise(0).cast("int")

    words, chars = F.greatest(measures["n_words"], F.lit(1)), F.greatest(measures["word_chars"], F.lit(1))
    share = lambda name, whole: measures[name] / whole
    # The bars that draw a table are no junk.
    symbols = (measures["n_symbols"] - measures["n_table_bars"]) / chars
    repeats, capitals = share("n_repeat_words", words), share("n_capitals", chars)
    echoes, length, lines = share("n_echoes", words), chars / words, share("n_dup_lines", F.greatest(measures["n_lines"], F.lit(1)))
    return F.struct(
        rule(words >= 40, words < 20, words < 10).alias("enough_words"),
        rule(symbols < 0.01, symbols > 0.05, symbols > 0.07).alias("few_symbols"),
        rule(repeats < 0.05, repeats > 0.3, repeats > 0.5).alias("few_repeats"),
        rule(lines < 0.2, lines > 0.4, lines > 0.7).alias("own_lines"),
        rule(capitals < 0.1, capitals > 0.3, capitals > 0.5).alias("few_capitals"),
        rule(echoes < 0.03, echoes > 0.1, echoes > 0.3).alias("no_echoes"),
        # Never glaring: some scripts put no spaces between words.
        rule(length.between(4, 7), ~length.between(2.5, 10)).alias("usual_words"),
    )


RULES = ["enough_words", "few_symbols", "few_repeats", "own_lines", "few_capitals", "no_echoes", "usual_words"]


class Kind(NamedTuple):
    """A kind of documents: its share of all, and how often each rule casts each vote on it, unless it abstains."""

    share: float
    rates: list[dict[int, float]]


# Good documents come first. Bad ones are bad in different ways, so each rule starts with a kind that it catches.
CAUGHT, MISSED = {GOOD: 0.05, BAD: 0.05, GLARING: 0.9}, {GOOD: 0.96, BAD: 0.03, GLARING: 0.01}
START = [Kind(0.86, [{GOOD: 0.9795, BAD: 0.02, GLARING: 0.0005}] * len(RULES))] + [
    Kind(0.02, [CAUGHT if caught == rule else MISSED for rule in RULES]) for caught in RULES]
MADE_UP = 10  # documents that vote by the starting rates, whatever the number of real ones
LEAST_ERROR = 0.01  # how often any rule calls good documents bad at least, so that no single vote decides


def good_probability(votes: Column, kinds: list[Kind]) -> Column:
    """Probability that a document with these votes is good."""
    def weight(kind: Kind) -> Column:
        logs = F.lit(math.log(kind.share))
        for rule, rates in zip(RULES, kind.rates):
            cast = F.when(votes[rule] == GOOD, math.log(rates[GOOD]))
            for vote in (BAD, GLARING):
                cast = cast.when(votes[rule] == vote, math.log(rates[vote]))
            logs += cast.otherwise(0.0)
        return F.exp(logs)

    weights = [weight(kind) for kind in kinds]
    return weights[0] / sum(weights[1:], weights[0])


def _rates(at: int, rule: int, cast: dict[int, float]) -> dict[int, float]:
    """How often a rule casts each vote on the kind at position ``at``, from the votes counted there.

    Two things stay as they start, because they say what the kinds are: good
    documents are hardly ever glaringly bad, and those that a rule catches
    mostly are. Else votes of one rule alone could count for either kind.
    Nor does a rule that never called a good document bad count as unerring.
    """
    start = START[at].rates[rule]
    if at == rule + 1:
        return start
    free = (GOOD, BAD) if at == 0 else (GOOD, BAD, GLARING)
    scale = sum(start[vote] for vote in free) / sum(cast[vote] for vote in free)
    rates = start | {vote: cast[vote] * scale for vote in free}
    if at == 0 and rates[BAD] < LEAST_ERROR:
        rates |= {GOOD: rates[GOOD] + rates[BAD] - LEAST_ERROR, BAD: LEAST_ERROR}
    return rates


def estimate(voted: DataFrame, steps: int = 200) -> list[Kind]:
    """Expectation-maximisation over the ``votes`` of all documents.

    They are counted by combination of votes first; only those counts, at most
    4 to the power of the number of rules, come to the driver.
    """
    alike = [(tuple(row["votes"]), row["count"]) for row in voted.groupBy("votes").count().collect()]
    total, kinds = sum(count for _, count in alike), START
    for _ in range(steps if total else 0):
        sums = [[MADE_UP * kind.share, [{vote: MADE_UP * rate for vote, rate in rates.items()} for rates in kind.rates]]
                for kind in START]
        for cast, count in alike:
            weights = [kind.share * math.prod(rates[vote] for vote, rates in zip(cast, kind.rates) if vote) for kind in kinds]
            whole = sum(weights)
            for weight, own in zip(weights, sums):
                part = count * weight / whole
                own[0] += part
                for vote, rates in zip(cast, own[1]):
                    if vote:
                        rates[vote] += part
        before, kinds = kinds, [Kind(share / (total + MADE_UP), [_rates(at, rule, cast) for rule, cast in enumerate(own)])
                                for at, (share, own) in enumerate(sums)]
        if abs(kinds[0].share - before[0].share) < 1e-6:
            break
    return kinds


def failed_outright(measures: Column) -> Column:
    """Too few words, or over 30% of them repeated: such documents go whatever the votes."""
    return (measures["n_words"] < 20) | (100 * measures["n_repeat_words"] > 30 * measures["n_words"])


def judged(documents: DataFrame, kinds: list[Kind]) -> DataFrame:
    """Measured documents with ``base_failed``, ``good_probability`` and ``kept``."""
    failed = failed_outright(F.col("measures"))
    probability = _bind(votes(F.col("measures")), lambda cast: good_probability(cast, kinds))
    return documents.withColumns({"base_failed": failed, "good_probability": probability,
                                  "kept": ~failed & (probability >= 0.5)})


def good_documents(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that are judged good, by their column ``text``; a null text is not."""
    checkpoint_root(documents.sparkSession)
    # Stored with their measures, which would else be taken again for every vote.
    rows = measured(documents.select(F.struct("*").alias("row"), "text")).drop("text").checkpoint()
    kinds = estimate(rows.select(votes(F.col("measures")).alias("votes")))
    return judged(rows, kinds).filter("kept").select("row.*")
