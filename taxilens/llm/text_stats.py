"""Counts that describe a text's form, taken over whole texts in one vectorised pass."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.llm.words import Words, merged, slices

#: n_words: words; word_chars: their code points; n_symbols: characters of
#: ``#*$%&|<>``; n_dup_lines: lines with a word that equal an earlier line;
#: n_repeat_words: words inside a three-word window that occurs twice or more;
#: n_lines: lines with a word; n_distinct_words; n_echo_words: words equal to the
#: one before; n_upper, n_lower: A-Z and a-z; n_digits: 0-9; n_marks: ``.,;:!?``;
#: n_shouts: exclamation marks; n_bars: vertical bars; n_enders: words that end
#: with ``.``, ``!`` or ``?``; longest_word: bytes.
COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words",
    "n_echo_words", "n_upper", "n_lower", "n_digits", "n_marks", "n_shouts", "n_bars", "n_enders", "longest_word",
)

_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_upper": bytes(range(ord("A"), ord("Z") + 1)),
    "n_lower": bytes(range(ord("a"), ord("z") + 1)),
    "n_digits": b"0123456789",
    "n_marks": b".,;:!?",
    "n_shouts": b"!",
    "n_bars": b"|",
}


def _repeats(values: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value, whether its owner holds it more than once, and whether it held it before."""
    order = np.lexsort((values, owner))
    v, o = values[order], owner[order]
    same = (v[1:] == v[:-1]) & (o[1:] == o[:-1])
    several, again = np.zeros(len(v), dtype=bool), np.zeros(len(v), dtype=bool)
    again[order[1:][same]] = True
    several[order[1:][same]] = several[order[:-1][same]] = True
    return several, again


def measure(words: Words) -> dict[str, np.ndarray]:
    """The counts named in ``COUNTS`` for each scanned text."""
    n, data, texts = len(words.bounds) - 1, words.data, words.texts
    hashes = words.hashes()
    out = {}
    for name, members in _CLASSES.items():
        table = np.zeros(256, dtype=bool)
        table[list(members)] = True
        out[name] = np.diff(np.concatenate([[0], np.cumsum(table[data])])[words.bounds])
    in_words = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=in_words[1:])
    out["word_chars"] = np.bincount(texts, in_words[words.ends] - in_words[words.starts], n).astype(np.int64)
    out["n_words"] = words.counts

    windows, first = words.windows(hashes, 3)
    several, _ = _repeats(windows, texts[first])
    covered = np.zeros(len(hashes), dtype=bool)
    for k in range(3):
        covered[first[several] + k] = True
    out["n_repeat_words"] = np.bincount(texts[covered], minlength=n)
    _, again = _repeats(hashes, texts)
    out["n_distinct_words"] = words.counts - np.bincount(texts[again], minlength=n)
    echo = np.flatnonzero((hashes[1:] == hashes[:-1]) & (texts[1:] == texts[:-1]))
    out["n_echo_words"] = np.bincount(texts[echo], minlength=n)
    last = data[words.ends - 1]
    out["n_enders"] = np.bincount(texts[(last == 0x2E) | (last == 0x21) | (last == 0x3F)], minlength=n)
    out["longest_word"] = np.zeros(n, dtype=np.int64)
    np.maximum.at(out["longest_word"], texts, words.ends - words.starts)

    breaks = np.flatnonzero(data == 0x0A)
    starts = merged(words.bounds[:-1], breaks + 1)
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data))
    ends = ends - (data[ends - 1] == 0x0A)
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[filled], ends[filled]
    owner = np.searchsorted(words.bounds, starts, "right") - 1
    _, again = _repeats(words.span_hashes(starts, ends), owner)
    out["n_lines"] = np.bincount(owner, minlength=n)
    out["n_dup_lines"] = np.bincount(owner[again], minlength=n)
    return out


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, words in slices(batches):
        found = measure(words)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc"), *(pa.array(found[c].astype(np.int64)) for c in COUNTS)], ["doc", *COUNTS]
        )


def text_stats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc`` (the id) and the counts of ``COUNTS`` for each row of ``docs``; a null text counts as empty."""
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).mapInArrow(
        _measure, f"doc {kind}, " + ", ".join(f"{c} long" for c in COUNTS)
    )
