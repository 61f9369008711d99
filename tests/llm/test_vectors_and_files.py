"""Embedding groups, components and token files against plain versions on small rows built here."""

import numpy as np

from sparkstats.llm.components import connected_components
from sparkstats.llm.embedding_groups import embedding_groups
from sparkstats.llm.token_files import document_lengths


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 90), (90, 90), (100, 90)], "a long, b long")
    assert {r.node: r.component for r in connected_components(links).collect()} == {**dict.fromkeys(range(41), 0), 100: 90, 90: 90}
    assert connected_components(links.limit(0)).count() == 0


def test_embedding_groups_match_all_pairs(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(12, 16))
    vectors = [(centres[k % 12] + rng.normal(0, 0.1 + 0.02 * (k % 5), 16)).astype("float32").tolist() for k in range(1500)]
    rows = [(k, v, k % 3) for k, v in enumerate([*vectors, vectors[0], vectors[0]])]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15]
    rows += [(2000 + k, v, 0) for k, v in enumerate(odd)] + [(2100, vectors[0], None), rows[5]]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, n string")
    found = {r.vec_id: (r.n_links, r.component_id) for r in embedding_groups(table).collect()}
    units = np.array([r[1] for r in rows[:1502]], float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows[:1502]])
    linked = (units @ units.T >= 0.98) & (labels[:, None] == labels)
    root = np.arange(1502)
    while (new := np.where(linked, root, 9999).min(1)).tolist() != root.tolist():
        root = new
    assert [found[k] for k in range(1502)] == [(int(linked[k].sum()) - 1, int(root[k])) for k in range(1502)]
    assert all(found[k] == (0, k) for k in (2000, 2001, 2002, 2003, 2004, 2005, 2100))
    assert embedding_groups(table.limit(0)).count() == 0


def test_documents_across_blocks(spark, tmp_path):
    files = {"a": [5, 6, 9, 9, 7, 9], "b": [1, 2, 3, 4, 5, 6, 7], "c": [], "d": [9]}
    for name, ids in files.items():
        (tmp_path / name).write_bytes(np.array(ids, "<u2").tobytes())
    for block in (2, 6, 1 << 20):
        rows = document_lengths(spark, str(tmp_path), 9, block_bytes=block).collect()
        assert sorted((r.file[-1], r.document, r.start, r.n_tokens, r.ended) for r in rows) == [
            ("a", 0, 0, 2, True), ("a", 1, 3, 0, True), ("a", 2, 4, 1, True), ("b", 0, 0, 7, False), ("d", 0, 0, 0, True)]
