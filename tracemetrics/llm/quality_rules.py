"""Weak supervision for text quality: rules vote or abstain, EM learns whom to trust.

Each rule calls a document good, bad or abstains. Expectation-maximisation over
the counts of vote patterns estimates how often each rule is right about good
and about bad documents; a document's posterior then weighs its votes. All text
work is Spark SQL expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemetrics.llm.tables import written

WHITE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
#: Very common short words of English, French, German and Spanish.
FUNCTION_WORDS = (
    "the", "of", "and", "to", "in", "a", "is", "that", "it", "for", "on", "with", "as", "was", "be", "by", "are", "this", "or", "an",
    "de", "la", "le", "les", "et", "des", "du", "un", "une", "que", "qui", "est", "dans", "pour", "sur", "au", "par", "en",
    "der", "die", "und", "den", "das", "von", "zu", "mit", "dem", "des", "ist", "im", "auf", "ein", "eine", "nicht", "für",
    "el", "los", "del", "las", "y", "se", "no", "por", "con", "su", "para", "al", "lo", "es", "una", "como")
ROUNDS = 50


def text_signals(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts that the rules read, a row per document.

    n_words; word_chars (code points in words); n_symbols; n_dup_lines (lines
    with a word that equal an earlier line); n_repeat_words (words inside
    three-word windows that the text holds more than once); n_function_words;
    n_lines with a word; n_capitals (A-Z) and n_marks (! and ?). Null and empty texts have zeros.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    found = lambda pattern: (F.size(F.split(F.col("text"), pattern, -1)) - 1).cast("long")
    words = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text")).withColumn("words", F.filter(F.split("text", WHITE, -1), lambda w: w != ""))
    lines = words.withColumn("lines", F.filter(F.split("text", "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    # Windows as (hash, place), sorted by hash: equal ones are neighbours.
    windows = lines.withColumn("windows", F.sort_array(F.transform(
        F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))),
        lambda w, i: F.struct(F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)).alias("hash"), i.alias("place")))))
    same = lambda x, other: F.coalesce(F.get("windows", other)["hash"] == x["hash"], F.lit(False))
    repeats = windows.withColumn("repeats", F.sort_array(F.transform(
        F.filter("windows", lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["place"])))
    covered = F.transform("repeats", lambda place, k: F.least(F.lit(3), F.coalesce(F.get("repeats", k + 1) - place, F.lit(3))))
    return repeats.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        found(SYMBOLS).alias("n_symbols"), (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.aggregate(covered, F.lit(0).cast("long"), lambda total, x: total + x).alias("n_repeat_words"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(*dict.fromkeys(FUNCTION_WORDS)))).cast("long").alias("n_function_words"),
        F.size("lines").cast("long").alias("n_lines"), found("[A-Z]").alias("n_capitals"), found("[!?]").alias("n_marks"))


def rule_votes() -> dict[str, Column]:
    """The rules over ``text_signals``: 1 good, -1 bad, 0 abstains (always for texts without words).

    A rule that looks for one fault abstains where it finds none, since most bad
    texts lack most faults. Missing function words are no fault: the text may be
    in another language, or source code. ``plain_text`` holds in any language.
    """
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    length = share("word_chars", "n_words")
    prose = share("n_function_words", "n_words")
    density = share("n_symbols", "word_chars")
    capitals, marks = share("n_capitals", "word_chars") > 0.3, share("n_marks", "n_words") > 0.3
    bad_if = lambda fault: F.when(fault, -1).otherwise(0)
    rules = {
        "function_words": F.when(prose >= 0.06, 1).otherwise(0),
        "plain_text": F.when((density < 0.05) & ~capitals & ~marks, 1).when(density > 0.06, -1).otherwise(0),
        "symbols": bad_if(share("n_symbols", "n_words") > 0.1),
        "repeated_words": bad_if(share("n_repeat_words", "n_words") > 0.3),
        "repeated_lines": bad_if(share("n_dup_lines", "n_lines") > 0.3),
        "capitals": bad_if(capitals),
        "marks": bad_if(marks),
        "word_length": bad_if((length < 2) | (length > 14)),
    }
    return {name: F.when(F.col("n_words") == 0, 0).otherwise(vote) for name, vote in rules.items()}


#: First guess of a rule's accuracy, its weight in documents, and bounds: a rule is at worst a weak hint.
GUESS, GUESS_WEIGHT, RANGE = 0.9, 10, (0.6, 0.99)


def estimate_accuracies(patterns: list[tuple[tuple[int, ...], int]]) -> tuple[float, list[float]]:
    """EM over (votes, documents): the share of good documents, and how often each rule's votes are right.

    At most 3 ** rules patterns exist, whatever the corpus.
    """
    rules = len(patterns[0][0]) if patterns else 0
    prior, right = GUESS, [GUESS] * rules
    for _ in range(ROUNDS):
        good = [posterior(votes, prior, right) for votes, _ in patterns]
        prior = min(0.99, max(0.01, sum(p * n for p, (_, n) in zip(good, patterns)) / max(1, sum(n for _, n in patterns))))
        for j in range(rules):
            voted = [(p if votes[j] > 0 else 1 - p, n) for p, (votes, n) in zip(good, patterns) if votes[j]]
            share = (GUESS_WEIGHT * GUESS + sum(p * n for p, n in voted)) / (GUESS_WEIGHT + sum(n for _, n in voted))
            right[j] = min(RANGE[1], max(RANGE[0], share))
    return prior, right


def _log_odds(p: float) -> float:
    return math.log(p / (1 - p))


def posterior(votes: tuple[int, ...], prior: float, right: list[float]) -> float:
    """Probability that a document with these votes is good."""
    return 1 / (1 + math.exp(-_log_odds(prior) - sum(vote * _log_odds(p) for vote, p in zip(votes, right))))


def judged_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.5) -> DataFrame:
    """``text_signals`` with base_failed, quality (posterior probability of being good) and kept.

    base_failed: under 50 words, or over half of the words in repeated windows.
    Such documents go; the others are kept from a quality of ``least``. Accuracies
    are learned from all documents. An empty table gives an empty table.
    """
    rules = rule_votes()
    signals = written(text_signals(docs, id_col, text_col).select("*", *(vote.cast("int").alias(f"vote_{name}") for name, vote in rules.items())), "signals")
    votes = [f"vote_{name}" for name in rules]
    prior, right = estimate_accuracies([(tuple(row[:-1]), row[-1]) for row in signals.groupBy(*votes).count().collect()])
    odds = F.lit(_log_odds(prior))
    for vote, accuracy in zip(votes, right):
        odds = odds + F.col(vote) * _log_odds(accuracy)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (signals.withColumn("base_failed", failed).withColumn("quality", 1 / (1 + F.exp(-odds)))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least)))
