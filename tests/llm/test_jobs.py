"""The text jobs over whole tables: certain spans against plain patterns, and the pipeline from documents to sequences."""

import hashlib
import re

import corpus_pipeline
from sparkstats.llm import queries
from tests.oracle import data_dir, duck

SF = "sf0.01"


def digest(spans):
    return hashlib.sha256(",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(spans)).encode()).hexdigest()


def luhn(d):
    return sum(int(c) if k % 2 == 0 else sum(map(int, str(2 * int(c)))) for k, c in enumerate(reversed(d))) % 10 == 0


def personal(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    kinds = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
    return [(m.start(), k, m.end(), kind) for k, (kind, pattern, good) in enumerate(kinds) for m in re.finditer(pattern, text) if good(m)]


def secrets(text):
    kinds = [("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
             ("access", "AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), ("hex", "[0-9a-f]+", lambda m: len(m[0]) >= 24)]
    return [(m.start(), k, m.end(), kind) for k, (kind, pattern, good) in enumerate(kinds) for m in re.finditer(pattern, text, re.ASCII) if good(m)]


def test_certain_spans_match_plain_patterns(spark):
    texts = dict(duck("SELECT doc_id, coalesce(text, '') FROM documents", data_dir(SF)).itertuples(index=False))
    for job, plain, kinds in ((queries.personal_data_scan, personal, ("email", "ip", "card", "phone")), (queries.secret_scan, secrets, ("assign", "access", "hex"))):
        found = {r.doc_id: (*(r[f"n_{k}"] for k in kinds), r.base_sha256) for r in job(spark, data_dir(SF)).collect()}
        spans = {k: plain(t) for k, t in texts.items()}
        assert found == {k: (*(sum(x[3] == kind for x in own) for kind in kinds), digest(own)) for k, own in spans.items()}
        assert any(spans.values())


def test_pipeline_keeps_most_documents_and_packs_them(spark):
    packed = corpus_pipeline.run(spark, data_dir(SF)).toPandas()
    ids = set(duck("SELECT doc_id FROM documents", data_dir(SF)).doc_id)
    assert set(packed.doc_id) <= ids and len(set(packed.doc_id)) > len(ids) / 2
    assert packed.groupby("sequence_id").length.sum().max() <= 2048
