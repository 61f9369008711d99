"""Token alignment against a comparison of all token pairs, on small made-up rows."""

import collections

from sparkstats.llm import token_alignment as alignment
from sparkstats.llm.vocabulary import encoding, load_ranks, vocabulary_path

RANKS, MODEL = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"


def spans(pieces):
    ends = [sum(map(len, pieces[:k + 1])) for k in range(len(pieces))]
    return list(zip([0, *ends], ends))


def plain(text):
    """Ids, groups and links of one text from the byte ranges of all tokens."""
    model, pieces = alignment.piece_model(vocabulary_path(MODEL))
    tokens = {v: k for k, v in load_ranks(vocabulary_path(RANKS)).items()}
    a, b = encoding(vocabulary_path(RANKS)).encode_ordinary(f" {text}"), model.encode(text or "")
    if not text or b"".join(pieces[k] for k in b) != f" {text}".encode():
        return [], [], "", []
    at_a, at_b = spans([tokens[k] for k in a]), spans([pieces[k] for k in b])
    links = [(x, y) for x, (s, e) in zip(a, at_a) for y, (t, f) in zip(b, at_b) if max(s, t) < min(e, f)]
    groups, low = [], 0
    for end in sorted({e for _, e in at_a} & {e for _, e in at_b}):
        groups.append("|".join(",".join(str(k) for k, (s, e) in zip(ids, at) if low <= s and e <= end) for ids, at in ((a, at_a), (b, at_b))))
        low = end
    return a, b, ";".join(groups), links


def test_alignment_matches_all_pairs(spark):
    texts = [None, "", " ", "hello hello  world", "unbelievable\n\ttokenization 12345", "Zwölf Boxkämpfer 😀 日本語", "<|endoftext|> <s> <0x41>", "holds ▁ itself",
             "\x00", "antidisestablishmentarianism " * 40, "hello hello  world"]
    rows = [(k, t, "x") for k, t in enumerate(texts)] + [(3, texts[3], "x"), (None, "hello", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, links string").repartition(3)
    n_b = len(alignment.piece_model(vocabulary_path(MODEL))[1])
    expected = [(k, plain(t)) for k, t, _ in rows]
    count = collections.Counter(link for _, (*_, links) in expected for link in links)
    highest = collections.Counter()
    for (_, b), n in count.items():
        highest[b] = max(highest[b], n)
    want = [(str(k), len(a), len(b), groups, len(links), sum(count[x] == highest[x[1]] for x in links), sum(count[x] for x in links))
            for k, (a, b, groups, links) in expected]
    for chunk_links in (20, alignment.CHUNK_LINKS):
        aligned = alignment.align_texts(docs, vocabulary_path(RANKS), vocabulary_path(MODEL), chunk_links)
        found = alignment.rate_links(aligned, n_b).collect()
        assert sorted((str(r.doc_id), r.n_a, r.n_b, r.groups, r.n_links, r.n_best, r.count_sum) for r in found) == sorted(want)
        assert all(r.n_groups == (r.groups.count(";") + 1 if r.groups else 0) for r in found)
    assert any("," in r[3] for r in want) and want[7][1] == 0
    assert alignment.rate_links(alignment.align_texts(docs.limit(0), vocabulary_path(RANKS), vocabulary_path(MODEL)), n_b).count() == 0
