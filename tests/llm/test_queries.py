"""What the jobs over a whole data folder return, against plain Python over the small table set."""

from __future__ import annotations

import math
import os
import re
import zlib
from hashlib import sha1, sha256

import numpy as np
import pytest
import sentencepiece
import xxhash

from closingbell.llm import personal_data, queries, secret_scan
from closingbell.sources.tables import read_table


@pytest.fixture(scope="module")
def texts(spark, small_dir):
    return {r.doc_id: r.text or "" for r in read_table(spark, small_dir, "documents").collect()}


def _hex(text):
    return sha256(text.encode()).hexdigest()


def test_token_ids_and_texts_are_digested(spark, small_dir, texts):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for row in queries.encode_documents(spark, small_dir).collect():
        ids = library.encode(texts[row.doc_id])
        assert tuple(row) == (row.doc_id, len(ids), _hex(",".join(map(str, ids))), _hex(library.decode(ids)))


@pytest.mark.parametrize("job,find,kinds", [
    (queries.scan_secrets, secret_scan.find_secrets, secret_scan.KINDS[:3]),
    (queries.scan_personal_data, personal_data.find_personal_data, personal_data.KINDS[:4])], ids=["secrets", "personal data"])
def test_spans_are_counted_and_digested(spark, small_dir, texts, job, find, kinds):
    rows = job(spark, small_dir).collect()
    for row in rows:
        spans = find(texts[row.doc_id])
        written = lambda spans: ",".join(f"{kind}:{start}:{end}" for kind, start, end, *_ in spans)
        base = [s for s in spans if s[3]]
        assert tuple(row) == (row.doc_id, *[sum(s[0] == kind for s in base) for kind in kinds], _hex(written(base)), written(spans))
    assert len(rows) == len(texts) and any(row.spans for row in rows)


def _simhash(text):
    words = [w.lower() for w in re.findall(rb"[^\x20\x09-\x0D]+", text.encode())]
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_are_written_in_16_digits_and_grouped(spark, small_dir, texts):
    prints = {i: _simhash(text) for i, text in texts.items()}
    group = {i: i for i in prints}
    for a in sorted(prints):
        for b in prints:
            if (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in queries.near_duplicates(spark, small_dir).collect()}
    assert found == {i: (f"{prints[i]:016x}", group[i]) for i in prints} and len(set(group.values())) < len(group)


def test_pages_come_back_with_their_digests(spark, small_dir):
    pages = {r.page_id: (r.html or "").encode() for r in read_table(spark, small_dir, "pages").collect()}
    largest = {}
    for page, html in sorted(pages.items()):
        largest[html if len(html) >= 1000 else page] = page
    for row in queries.archive_pages(spark, small_dir).collect():
        html = pages.pop(row.page_id)
        stored = largest[html if len(html) >= 1000 else row.page_id]
        revisit = stored != row.page_id
        assert tuple(row) == (row.page_id, len(html), sha1(html).hexdigest(), "revisit" if revisit else "response", stored if revisit else None, True)
    assert not pages


def test_languages_are_held_out_by_id_and_told(spark, small_dir):
    languages = {r.doc_id: r.lang for r in read_table(spark, small_dir, "documents").collect()}
    rows = queries.identify_languages(spark, small_dir).collect()
    assert all(row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) and 0 <= row.score <= 1 for row in rows)
    held = [row for row in rows if row.held_out and languages[row.doc_id]]
    assert len(rows) == len(languages) and sum(row.lang_pred == languages[row.doc_id] for row in held) >= 0.9 * len(held)


def test_nearest_vectors_have_exact_scores(spark, small_dir):
    vectors = {r.vec_id: np.array(r.embedding, float) for r in read_table(spark, small_dir, "embeddings").collect()}
    cosine = lambda a, b: a @ b / math.sqrt(a @ a) / math.sqrt(b @ b)
    rows = queries.nearest_vectors(spark, small_dir).collect()
    want = {q: sorted((-cosine(v, vectors[q]), i) for i, v in vectors.items() if i != q)[:5] for q in vectors if q % 50 == 0}
    assert {(r.query_id, r["rank"]) for r in rows} == {(q, rank) for q in want for rank in range(1, 6)}
    assert all(math.isclose(r.score, cosine(vectors[r.vec_id], vectors[r.query_id]), abs_tol=1e-12) for r in rows)
    assert sum(r.vec_id in {i for _, i in want[r.query_id]} for r in rows) >= 0.9 * len(rows)


def test_shards_proofs_and_clusters_cover_every_row(spark, small_dir, texts):
    shards = queries.shard_documents(spark, small_dir).collect()
    assert all((r["size"], r.text_crc32, r.law, r.grown_shard) == (
        len(texts[r.doc_id].encode()) + 16, zlib.crc32(texts[r.doc_id].encode()), "bytes", None) and 0 <= r.shard < 40 for r in shards)
    proofs = queries.prove_documents(spark, small_dir).collect()
    assert len(shards) == len(proofs) == len(texts) and len({r.root for r in proofs}) == 1
    assert all(r.verified == (zlib.crc32(str(r.doc_id).encode()) % 7 != 0) for r in proofs)
    clusters = queries.cluster_vectors(spark, small_dir).collect()
    inertia = {}
    for row in clusters:
        inertia[row.cluster] = inertia.get(row.cluster, 0) + row.distance
    assert all((row.cluster_inertia, row.inertia) == (inertia[row.cluster], sum(inertia.values())) for row in clusters)
    assert len({(row.cluster, row.centroid_sha256) for row in clusters}) == len(inertia)
