"""Quality rules combined by weak supervision.

Each rule looks at one measure of a text and votes good or bad, or abstains.
Rules err, and none is trusted outright: expectation-maximisation over the
whole corpus's votes estimates how often each rule votes either way on good and
on bad texts. A text is kept if its votes make good quality more likely than
not. Everything runs as Spark expressions; only the counts of the distinct vote
patterns, at most three to the power of the number of rules, reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.common import SPACE_RUN, SPACES, let, stored

GOOD, ABSTAIN, BAD = 1, 0, -1
ROUNDS = 200


def _count(text: Column, characters: str) -> Column:
    return (F.size(F.split(text, characters)) - 1).cast("bigint")


def _repeat_words(words: Column, n: Column) -> Column:
    """How many words lie in three-word windows that occur at least twice.

    Each window is one number: its hash with the position in the low bits.
    Sorted, equal windows are neighbours, and no pairs are formed.
    """
    low = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.ceil(F.log2(n + 1)).cast("int")) - 1

    def repeated(found: Column, low: Column) -> Column:
        def same(x: Column, i: Column) -> Column:
            return F.coalesce(x.bitwiseXOR(F.get(found, i)).bitwiseOR(low) == low, F.lit(False))
        return F.transform(F.filter(found, lambda x, i: same(x, i + 1) | same(x, i - 1)), lambda x: x.bitwiseAND(low))

    def windows(low: Column) -> Column:
        return F.sort_array(F.transform(F.sequence(F.lit(0), (n - 3).cast("int")), lambda i: F.xxhash64(
            F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).bitwiseOR(low) - low + i))

    places = let(low, lambda low: let(windows(low), lambda found: F.sort_array(repeated(found, low))))
    start = F.struct(F.lit(0).cast("bigint").alias("end"), F.lit(0).cast("bigint").alias("n"))
    return F.when(n < 4, F.lit(0).cast("bigint")).otherwise(F.aggregate(
        places, start, lambda done, p: F.struct((p + 3).alias("end"), (done["n"] + p + 3 - F.greatest(p, done["end"])).alias("n")),
        lambda done: done["n"]))


def text_measures(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns (all by default) and the measures that the rules look at.

    ``n_words`` between ASCII white space, ``word_chars`` in them, ``n_symbols``
    of ``#*$%&|<>``, ``n_dup_lines`` (lines with a word, equal to an earlier
    one), ``n_repeat_words`` (words in three-word windows found at least twice),
    ``n_lines`` with a word, ``n_capitals`` (A to Z) and ``n_shouts`` (``!``).
    A null text has no words; all its measures are zero.
    """
    keep = docs.columns if keep is None else keep
    text = F.coalesce(F.col(text_col), F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACES))
    split = docs.select(*keep, text.alias("_text"), F.when(trimmed == "", F.array().cast("array<string>"))
                        .otherwise(F.split(trimmed, SPACE_RUN)).alias("_words"),
                        F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "").alias("_lines"))
    words, n = F.col("_words"), F.size("_words").cast("bigint")
    return split.select(
        *keep, n.alias("n_words"), F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
        _count(F.col("_text"), "[#*$%&|<>]").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        _repeat_words(words, n).alias("n_repeat_words"), F.size("_lines").cast("bigint").alias("n_lines"),
        _count(F.col("_text"), "[A-Z]").alias("n_capitals"), _count(F.col("_text"), "!").alias("n_shouts"))


def _vote(bad: str, good: str) -> Column:
    return F.when(F.expr(bad), BAD).when(F.expr(good), GOOD).otherwise(ABSTAIN)


def rule_votes() -> dict[str, Column]:
    """The votes on a text's measures: 1 good, -1 bad, 0 abstains. Texts without words get no vote but the first."""
    return {
        "enough_words": _vote("n_words < 20", "n_words >= 100"),
        "few_symbols": _vote("n_words > 0 AND 10 * n_symbols > n_words", "n_words > 0 AND 100 * n_symbols <= n_words"),
        "own_lines": _vote("n_lines > 1 AND 10 * n_dup_lines > 3 * n_lines", "n_lines > 1 AND 20 * n_dup_lines <= n_lines"),
        "own_phrases": _vote("n_words > 0 AND 5 * n_repeat_words > n_words", "n_words > 0 AND 20 * n_repeat_words <= n_words"),
        "usual_words": _vote("n_words > 0 AND (word_chars < 3 * n_words OR word_chars > 12 * n_words)",
                             "word_chars >= 4 * n_words AND word_chars <= 9 * n_words AND n_words > 0"),
        "no_shouting": _vote("n_words > 0 AND (2 * n_capitals > word_chars OR 5 * n_shouts > n_words)",
                             "n_words > 0 AND 10 * n_capitals <= word_chars AND 100 * n_shouts <= n_words"),
    }


@dataclass(frozen=True)
class RuleModel:
    """The share of good texts, and for each rule the chance of its votes on good and on bad texts."""

    good_share: float
    chances: dict[str, dict[int, tuple[float, float]]]

    def log_odds(self, votes: dict[str, int]) -> float:
        return math.log(self.good_share / (1 - self.good_share)) + sum(
            math.log(self.chances[r][v][0] / self.chances[r][v][1]) for r, v in votes.items())

    def good_probability(self) -> Column:
        """Posterior probability of good quality, from columns named like the rules."""
        total = F.lit(math.log(self.good_share / (1 - self.good_share)))
        for rule, by_vote in self.chances.items():
            odds = {v: math.log(a / b) for v, (a, b) in by_vote.items()}
            total = total + F.when(F.col(rule) == GOOD, odds[GOOD]).when(F.col(rule) == BAD, odds[BAD]).otherwise(odds[ABSTAIN])
        return 1 / (1 + F.exp(-total))


def fit_rules(patterns: list[tuple[dict[str, int], int]]) -> RuleModel:
    """Estimate how far each rule can be trusted from vote patterns and their counts, without labels.

    Starts from the belief that rules mostly vote right; the estimates are then
    repeated until they settle.
    """
    rules = list(patterns[0][0]) if patterns else list(rule_votes())
    model = RuleModel(0.8, {r: {GOOD: (0.7, 0.2), ABSTAIN: (0.2, 0.2), BAD: (0.1, 0.6)} for r in rules})
    total = sum(n for _, n in patterns)
    if not total:
        return model
    for _ in range(ROUNDS):
        good = [n / (1 + math.exp(-max(-500.0, min(500.0, model.log_odds(v))))) for v, n in patterns]
        all_good = sum(good)
        chances = {}
        for r in rules:
            by_vote = {}
            for vote in (GOOD, ABSTAIN, BAD):
                yes = sum(g for (v, _), g in zip(patterns, good) if v[r] == vote)
                both = sum(n for v, n in patterns if v[r] == vote)
                by_vote[vote] = ((yes + 1) / (all_good + 3), (both - yes + 1) / (total - all_good + 3))
            chances[r] = by_vote
        new = RuleModel((all_good + 1) / (total + 2), chances)
        settled = abs(new.good_share - model.good_share) < 1e-9
        model = new
        if settled:
            break
    return model


def judge_quality(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns (all by default), the text measures, the votes, ``good_probability`` and ``good``.

    One row for each input row; rows with empty or null texts are judged by the
    same votes. An empty table gives an empty result.
    """
    votes = rule_votes()
    measured = stored(text_measures(docs, text_col, keep).withColumns(votes))
    counted = measured.groupBy(*votes).count().collect()  # at most 3 ** len(votes) rows
    model = fit_rules([({r: row[r] for r in votes}, row["count"]) for row in counted])
    return (measured.withColumn("good_probability", model.good_probability())
            .withColumn("good", F.col("good_probability") >= 0.5))
