"""Quality filtering by weak supervision.

Each rule votes for or against a text, or abstains. Expectation-maximisation
over the votes of all documents estimates how often good and bad texts draw each
vote from each rule, without any labels, and turns a text's votes into the
probability that it is good. Few rules decide alone, so one that misfires does
not reject a text that the others support.

Votes take few different patterns, so the estimation sees the number of
documents per pattern: exact for all documents, and as small at any scale.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilens.llm.text_stats import text_stats
from taxilens.storage import StepTables

FOR, AGAINST, ABSTAIN = 2, 1, 0
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Documents that each rule's assumed accuracy counts for besides the observed votes.
PRIOR_DOCUMENTS = 20.0
PRIOR_ACCURACY = 0.85
PRIOR_GOOD = 0.8
#: A rule votes against at most this share of the good texts. Without the bound, a
#: common fault that one rule alone detects could pass for a habit of good texts.
MAX_MISFIRES = 0.01
#: A rule votes against at least this share of the bad texts on which it votes, so
#: texts that pass every rule can't make up a class of bad ones.
MIN_CATCHES = 0.2


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, AGAINST).when(good, FOR).otherwise(ABSTAIN)


def rules() -> dict[str, Column]:
    """Each rule's vote, over the columns of ``text_stats``.

    The estimation takes votes for independent, so each fault has one rule.
    """
    words = F.greatest(F.col("n_words"), F.lit(1))
    letters = F.greatest(F.col("n_upper") + F.col("n_lower"), F.lit(1))

    def share(name: str) -> Column:
        return F.col(name) / words

    return {
        "symbols": _vote(share("n_symbols") < 0.02, share("n_symbols") > 0.1),
        "echoes": _vote(share("n_echo_words") < 0.05, share("n_echo_words") > 0.15),
        "shouting": _vote(
            (F.col("n_upper") < 0.12 * letters) & (share("n_shouts") < 0.02),
            (F.col("n_upper") > 0.3 * letters) | (share("n_shouts") > 0.1),
        ),
        "repeated_lines": _vote(
            (F.col("n_lines") > 1) & (F.col("n_dup_lines") == 0), F.col("n_dup_lines") > 0.5 * F.col("n_lines")
        ),
        "word_length": _vote(
            F.col("word_chars").between(3 * words, 9 * words), ~F.col("word_chars").between(2 * words, 15 * words)
        ),
    }


def estimate(votes: np.ndarray, counts: np.ndarray, steps: int = 500) -> np.ndarray:
    """The probability of being good for each row of ``votes``, seen ``counts`` times.

    Latent-class estimation with a prior by which rules are right more often than
    not. An abstention says nothing about the text.
    """
    against, given = (votes == AGAINST).astype(float), (votes != ABSTAIN).astype(float)
    right = PRIOR_DOCUMENTS * np.array([[1 - PRIOR_ACCURACY], [PRIOR_ACCURACY]])
    good = np.clip(1 - 2 * against.sum(axis=1) / np.maximum(given.sum(axis=1), 1), 0.02, 0.98)
    for _ in range(steps):
        weight = np.stack([counts * good, counts * (1 - good)])
        rate = (weight @ against + right) / (weight @ given + PRIOR_DOCUMENTS)
        rate = np.stack([np.minimum(rate[0], MAX_MISFIRES), np.maximum(rate[1], MIN_CATCHES)])
        share = weight.sum(axis=1) + PRIOR_DOCUMENTS * np.array([PRIOR_GOOD, 1 - PRIOR_GOOD])
        fit = against @ np.log(rate).T + (given - against) @ np.log1p(-rate).T + np.log(share / share.sum())
        new = 1 / (1 + np.exp(np.clip(fit[:, 1] - fit[:, 0], -700, 700)))
        if np.abs(new - good).max(initial=0) < 1e-6:
            break
        good = new
    return good


def quality_votes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, the counts of ``text_stats``, ``base_failed``, ``quality`` and ``kept``.

    ``base_failed`` marks texts of under ``MIN_WORDS`` words and texts of which more
    than ``MAX_REPEAT_PERCENT`` percent repeat. ``quality`` is the probability that
    the text is good, and ``kept`` is true for texts that passed the base rules with
    at least 0.5. Null and empty texts have no words and fail; null ids and repeated
    rows are judged like others.
    """
    spark = docs.sparkSession
    names = list(rules())
    stats = StepTables(spark, "quality-rules").put(
        text_stats(docs, id_col, text_col).withColumn(
            "votes", sum((v * 3**k for k, v in enumerate(rules().values())), F.lit(0))
        )
    )
    # At most 3 ** len(rules) patterns exist, whatever the number of documents.
    patterns = stats.groupBy("votes").count().collect()
    codes = np.array([r["votes"] for r in patterns], dtype=np.int64)
    votes = codes[:, None] // 3 ** np.arange(len(names))[None, :] % 3
    good = estimate(votes, np.array([r["count"] for r in patterns], dtype=float))
    table = spark.createDataFrame([(int(c), float(g)) for c, g in zip(codes, good)], "votes int, quality double")
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    return (
        stats.join(F.broadcast(table), "votes")
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))
        .withColumnRenamed("doc", id_col)
    )
