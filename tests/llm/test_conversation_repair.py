"""Conversation repairs against trying all edits, on small made-up conversations."""

import hashlib
import random
import re

from taxilens.llm.conversation_repair import LETTERS, cheapest_edits, repaired

SCHEMA = "conv_id long, turn long, role string, text string, found string"
SOUND = re.compile(r"(s?(ua)+)?")


def all_repairs(rows, done="", initials=""):
    """Every (cost, edits, role initials) with at most two insertions in a row; rows are (initial, fault)."""
    for inserted in range(3 if len(rows) else 4):
        # What an inserted or changed row becomes is tried both ways.
        for new in {"": [""], "I": ["u", "a"], "II": ["ua", "au"], "III": []}["I" * inserted]:
            cost, edits, so_far = 3 * inserted, "I" * inserted, initials + new
            if not rows:
                yield cost, edits, so_far
                continue
            (initial, fault), rest = rows[0], rows[1:]
            ways = [(4, "D", "")]
            if fault in ("", "truncated"):
                extra = 3 * (fault == "truncated")
                ways += [(extra, "K", initial), (3 + extra, "R", "u"), (3 + extra, "R", "a")]
            for more, edit, role in ways:
                if re.fullmatch(r"s?(ua)*u?", so_far + role):
                    for cost_after, edits_after, whole in all_repairs(rest, done, so_far + role):
                        yield cost + more + cost_after, edits + edit + edits_after, whole


def cheapest(rows):
    return min((cost, edits) for cost, edits, whole in all_repairs(rows) if SOUND.fullmatch(whole))


def letter(initial, fault):
    return LETTERS[4 * ["", "truncated", "blank", "duplicate"].index(fault) + "sua".find(initial) % 4]


def test_cheapest_edits_match_trying_all():
    rng = random.Random(3)
    faults = ["", "", "", "truncated", "blank", "duplicate"]
    short = [[(rng.choice("suax"), rng.choice(faults)) for _ in range(rng.randint(0, 4))] for _ in range(150)]
    found = cheapest_edits(["".join(letter(*r) for r in rows) for rows in short])
    assert found == [cheapest(rows) for rows in short]


def test_long_conversations_share_rules():
    whole = "bc" * 3000
    assert cheapest_edits([whole, "a" + whole, whole + "b", whole[:1000] + "b" + whole[1000:]]) == [
        (0, "K" * 6000),
        (0, "K" * 6001),
        (3, "K" * 6000 + "KI"),
        (3, "K" * 1000 + "KI" + "K" * 5000),
    ]


def expected(rows):
    """Counts, repair and digest of (turn, role, text) rows, read one by one."""
    rows = [(turn, " " if role is None else role, " " if text is None else text) for turn, role, text in rows]
    codes, seen = [], set()
    for _, role, text in rows:
        stripped = text.strip(" \t\n\v\f\r")
        fault = "blank" if not stripped else "duplicate" if (role, text) in seen else "" if stripped[-1] in ".!?" else "truncated"
        seen.add((role, text))
        codes.append((role[:1] if role[:1] in ("s", "u", "a") else "x", fault))
    cost, edits = cheapest(codes)
    lines, left = [], list(rows)
    for edit in edits:
        due = "assistant" if lines and lines[-1][0] == "u" else "user"
        if edit == "I":
            lines.append(f"{due}:")
            continue
        _, role, text = left.pop(0)
        if edit != "D":
            lines.append(f"{role if edit == 'K' else due}:{text}")
    turns = {turn for turn, _, _ in rows if turn is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    tally = [sum(f == name for _, f in codes) for name in ("blank", "duplicate", "truncated")]
    illegal = sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in zip(codes, codes[1:]))
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return (gaps, *tally, illegal, cost, edits, digest)


def test_repairs_of_stored_conversations(spark):
    # The turns below are made up for this test.
    conversations = {
        1: [(0, "system", "Be kind."), (1, "user", "Why?"), (2, "assistant", "So.")],
        2: [(0, "user", "Why?"), (0, "user", "Why?"), (3, "assistant", "Cut off in the")],
        3: [(None, "user", "First."), (1, None, "No role."), (5000, "assistant", "Far\naway! \n"), (9000, "user", None)],
        4: [(None, None, None)],
        5: [(0, "assistant", ""), (1, "assistant", " \t"), (2, "assistant", "é?"), (3, "system", "Late.")],
        6: [(2, "user", "a long text. " * 50000), (4, "user", "a long text. " * 50000)],
        None: [(1, "user", "No id."), (2, "assistant", "None.")],
    }
    rows = [(k, *row, "extra") for k, own in conversations.items() for row in own]
    random.Random(4).shuffle(rows)
    ids = spark.createDataFrame([(k,) for k in [*conversations, 7]], "conv_id long")
    found = repaired(spark.createDataFrame(rows, SCHEMA).repartition(3), ids).collect()
    assert {r.conv_id: tuple(r)[1:] for r in found} == {k: expected(v) for k, v in (conversations | {7: []}).items()}
    assert len(found) == len(conversations) + 1


def test_no_conversations(spark):
    assert repaired(spark.createDataFrame([], SCHEMA)).count() == 0
