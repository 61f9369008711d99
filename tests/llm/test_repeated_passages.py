"""Removal of repeated passages against a comparison of all 50-byte strings, on small made-up rows."""

import numpy as np
import pyarrow as pa
import pytest

from sparkstats.llm import repeated_passages as passages


def plain(rows):
    """Removed flags of every row by looking up each window's smallest doc_id."""
    least = {}
    for doc, text in rows:
        raw = (text or "").encode()
        for k in range(len(raw) - 49 if doc is not None else 0):
            least[raw[k:k + 50]] = min(doc, least.get(raw[k:k + 50], doc))
    found = []
    for doc, text in rows:
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for k in range(len(raw) - 49 if doc is not None else 0):
            if least[raw[k:k + 50]] < doc:
                gone[k:k + 50] = True
        found.append((doc, raw, gone))
    return found


def made_up_rows():
    rng = np.random.default_rng(4)
    prose = lambda n: " ".join(rng.choice(["über", "stone", "a", "river", "ñandú", "light", "of", "winter", "x" * 9], n))
    passage, near = prose(30), prose(80)
    texts = [None, "", "short", near, near, near[:200] + "!" + near[200:], "a" * 400, "a" * 49, "b" + "a" * 50, "ab" * 300, passage * 3,
             *(prose(40) + passage + prose(15) for _ in range(12)), prose(5000) + near, prose(20) + near[100:149], near[100:150], near[100:151] + "\x00"]
    rows = [(int(k), t) for k, t in zip(rng.permutation(len(texts)), texts)]
    return rows + [rows[4], (rows[5][0], passage), (None, near)]


@pytest.mark.parametrize("most_runs", [10_000, 2])
def test_removes_what_smaller_documents_hold(spark, most_runs):
    rows = made_up_rows()
    table = spark.createDataFrame([(*r, "other", 1) for r in rows], "doc_id long, text string, slice string, row int")
    found = sorted((r.doc_id is None, r.doc_id, bytes(r.kept), r.n_bytes, tuple(map(tuple, r.removed))) for r in passages.remove_repeats(table, most_runs).collect())
    expected = []
    for doc, raw, gone in plain(rows):
        edges = np.flatnonzero(np.diff(np.concatenate(([0], gone.astype(int), [0])))).reshape(-1, 2)
        expected.append((doc is None, doc, np.frombuffer(raw, np.uint8)[~gone].tobytes(), len(raw), tuple(map(tuple, edges.tolist()))))
    assert found == sorted(expected)
    assert any(r[4] for r in found) and passages.remove_repeats(table.limit(0)).count() == 0


def test_interval_expansion_finds_all_common_prefixes():
    rng = np.random.default_rng(6)
    text = np.concatenate([np.append(rng.integers(97, 99, n), passages.END) for n in rng.integers(1, 60, 80)]).astype(np.uint8)
    order = passages.suffix_order(text)
    raw = text.tobytes()
    for least in (1, 3, 8):
        ended = passages.prefix_ends(text, order, least)
        group = dict(zip(order.tolist(), np.cumsum(ended).tolist()))
        windows = {}
        for k in range(len(raw)):
            if b"\xff" not in raw[k:k + least] and k + least <= len(raw):
                windows.setdefault(raw[k:k + least], set()).add(group[k])
        assert all(len(g) == 1 for g in windows.values()) and len(set().union(*windows.values())) == len(windows)


def test_runs_cover_every_window_once():
    texts = pa.array(["x" * 300, None, "", "y" * 49, "z" * 50, "the quick brown fox " * 9])
    own, start, windows, anchor = passages.window_runs(texts)
    assert np.bincount(own, windows, 6).tolist() == [251, 0, 0, 0, 1, 131] and windows.max() <= passages.RUN_WINDOWS
