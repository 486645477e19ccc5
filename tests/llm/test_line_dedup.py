"""Repeated passages against comparing all windows of three lines one by one, on made-up texts."""

import random

from pyspark.sql import functions as F

from taxilens.llm.line_dedup import MIN_REPEATED_CHARS, _restored, _with_lines, without_repeated_passages
from tests.llm.test_corpus_operators import made_up

SCHEMA = "doc_id long, text string, row_key string, n_lines string, firsts string"


def expected(lines_of):
    """Each document's characters that stay, with the first occurrence of every window kept."""
    seen, left = set(), {}
    for doc in sorted(lines_of):
        lines, covered = lines_of[doc], set()
        for i in range(len(lines) - 2):
            window = tuple(line.strip(" ") for line in lines[i : i + 3])
            if window in seen:
                covered.update(range(i, i + 3))
            seen.add(window)
        for i in sorted(covered):
            run = [i]
            while run[-1] + 1 in covered:
                run.append(run[-1] + 1)
            if i - 1 not in covered and sum(len(lines[k]) for k in run) < MIN_REPEATED_CHARS:
                covered.difference_update(run)
        left[doc] = "".join(line for i, line in enumerate(lines) if i not in covered)
    return left


def test_matches_comparing_all_windows(spark):
    rng = random.Random(8)
    passages = [made_up(700 + k, n) for k, n in enumerate((6, 15, 25, 40, 60, 200))]
    texts = []
    for k in range(40):
        parts = [made_up(800 + 3 * k, 10), *rng.choices(passages, k=2), made_up(801 + 3 * k, 12)]
        rng.shuffle(parts)
        texts.append(rng.choice([" ", "\n", "  ", "\n\n"]).join(parts))
    texts += ["a\x01b \x02a \x02b\x01 " + passages[4], passages[4] + " \n ", "", " ", "\n", texts[3]]
    docs = spark.createDataFrame([(k, t, "own", "x", "y") for k, t in enumerate(texts)], SCHEMA).repartition(3)
    cut = _with_lines(docs).withColumn("same", _restored(F.col("lines")) == F.col("text")).collect()
    assert all(r.same for r in cut)
    left = expected({r.doc_id: r.lines for r in cut})
    found = without_repeated_passages(docs).collect()
    assert len(found) == len(texts)
    changed = 0
    for r in found:
        assert (r.row_key, r.firsts) == ("own", "y") and isinstance(r.n_lines, int)
        plain = left[r.doc_id].replace("\n ", "\n").replace("\x02a", "\x01").replace("\x02b", "\x02")
        assert r.text.strip(" ") == plain.strip(" ")
        assert (r.n_removed > 0) == (r.text != texts[r.doc_id])
        changed += r.n_removed > 0
    assert changed > 30


def test_repeated_rows_and_null_ids(spark):
    text = made_up(900, 80)
    rows = [(5, text), (5, text), (None, text), (7, text), (8, None)]
    found = without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.text) for r in found if r.text) == [("None", text)]
    assert len(found) == 5
