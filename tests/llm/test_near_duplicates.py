"""Near duplicates hidden among texts on one template that are almost, but not quite, alike."""

import random

import pytest

from taxilens.llm import near_duplicates as nd
from taxilens.llm.near_duplicates import near_duplicates
from taxilens.storage import StepTables


def _words(rng, n):
    return ["".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(n)]


@pytest.mark.parametrize("texts, share", [(300, 0.78), (1500, 0.78)])
def test_pairs_in_a_crowd_just_below_the_threshold_are_found(spark, texts, share):
    rng = random.Random(texts)
    n = 300
    common = round(2 * share / (1 + share) * n)  # of both sets, so that their similarity is ``share``
    template = _words(rng, common)
    rows = [(k, " ".join(template + _words(rng, n - common))) for k in range(texts)]
    partners = {}
    for k in range(20):  # copies that keep a few more words than the template
        own = rows[k][1].split()
        partners[texts + k] = k
        rows.append((texts + k, " ".join(own[: common + 10] + _words(rng, n - common - 10))))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), shingle_words=1)
    groups = {r.doc_id: r.component_id for r in found.collect()}
    assert groups == {k: partners.get(k, k) for k, _ in rows}


def test_a_crowd_gives_no_pairs_with_texts_that_share_too_little(spark):
    """Copies on a template don't meet longer texts that hold it too, at a similarity of 0.75."""
    rng = random.Random(5)
    template = _words(rng, 92)
    rows = [(b"a%d" % k, b"a", k, 100, " ".join(template + _words(rng, 8))) for k in range(30)]
    rows += [(b"b%d" % k, b"b%d" % k, 100 + k, 114, " ".join(template + _words(rng, 22))) for k in range(30)]
    rows.append((b"c", b"c", 200, 100, " ".join(rows[-1][4].split()[:100])))
    texts = spark.createDataFrame(rows, "node binary, component binary, row_key long, size long, text string")
    steps = StepTables(spark, "crowd")
    pairs = nd._pairs_by_rare_shingles(
        steps, texts.select("node", "component"), texts.drop("component", "text"), texts.select("row_key", "text"), 1, 80
    ).collect()
    assert (b"c", b"b29") in pairs
    assert all(b"c" in tuple(pair) for pair in pairs)  # a row itself looks for field names


@pytest.mark.parametrize("turn", [0, 1])
def test_a_bucket_gives_one_pair_for_each_of_its_other_nodes(spark, turn):
    rows = [(band, b"n%d" % k, b"n%d" % k) for band in range(3) for k in range(20)]
    buckets = spark.createDataFrame(rows, "band long, node binary, component binary")
    assert nd._leader_pairs(buckets.where("band = 0"), turn).count() == 19
    assert nd._leader_pairs(buckets, turn).count() <= 3 * 19
