import re
from collections import Counter, defaultdict

import xxhash

from cirrus.llm import components, digest_index, simhash, texts
from tests.llm.conftest import ODD_ROWS


def test_exact_copies_keep_smallest_id(spark, odd_docs, scratch):
    found = digest_index.DigestIndex(spark, f"{scratch}/index", 4).add(odd_docs).collect()
    groups = defaultdict(list)
    for doc_id, text, _ in ODD_ROWS:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    expected = Counter((i, min(j for j in ids if j is not None), len(ids)) for ids in groups.values() for i in ids)
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"]) for r in found) == expected
    assert sum(r["kept"] for r in found) == len(groups)


def test_index_remembers_earlier_batches(spark, scratch):
    path = f"{scratch}/index"
    digest_index.DigestIndex(spark, path, 4).add(spark.createDataFrame([(5, "a b"), (6, "c")], "doc_id long, text string")).collect()
    later = spark.createDataFrame([(1, "a  b"), (2, "d"), (3, "d")], "doc_id long, text string")
    index = digest_index.DigestIndex(spark, path, 4)
    assert sorted((r["doc_id"], r["keep_id"], r["kept"]) for r in index.add(later).collect()) == [(1, 5, False), (2, 2, True), (3, 2, False)]
    assert index.table().count() == 3


def test_kept_rows_leave_one_of_each_text(spark, odd_docs, no_docs, scratch):
    index = digest_index.DigestIndex(spark, f"{scratch}/index", 4)
    kept = texts.keep_rows(odd_docs, index.add(odd_docs).where("kept").select(texts.ROW_KEY))
    assert kept.columns == odd_docs.columns and kept.count() == 7
    assert index.add(no_docs).count() == 0


def plain_fingerprint(text):
    words = text.encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_definition():
    for _, text, _ in ODD_ROWS:
        assert simhash.fingerprint(text or "") % (1 << 64) == plain_fingerprint(text or "")


def test_links_connect_exactly_what_pairs_connect(spark):
    base = [0, -1, 0x0123456789ABCDEF, 0x7000000000000001]
    words = {b ^ m for b in base for m in (0, 1, 6, 0x30, 0x1C0, 0xF000, 1 << 40 | 3)}
    words |= {w ^ -(1 << 63) for w in list(words)[:6]}
    links = simhash.link_fingerprints(spark.createDataFrame([(w,) for w in words], "fingerprint long"))
    roots = {r["node"]: r["root"] for r in components.connected_components(links).collect()}
    above = {w: w for w in words}

    def top(w):
        return w if above[w] == w else top(above[w])

    for a in words:
        for b in words:
            if ((a ^ b) % (1 << 64)).bit_count() <= 2:
                above[max(top(a), top(b))] = min(top(a), top(b))
    assert {w: roots.get(w, w) for w in words} == {w: top(w) for w in words}


def test_near_copies_form_groups(odd_docs, no_docs):
    found = simhash.near_duplicates(odd_docs).collect()
    group = defaultdict(set)
    for r in found:
        group[r["component_id"]].add(r["doc_id"])
    assert group[1] == {1, 2, None} and group[3] == {3, 4, 5} and group[6] == {6, 7}
    assert len(found) == len(ODD_ROWS)
    assert simhash.near_duplicates(no_docs).count() == 0


def test_one_text_is_kept_without_ids(spark):
    docs = spark.createDataFrame([(None, "one two three four"), (None, "One  two three four"), (None, "ONE two three four")], "doc_id long, text string")
    assert simhash.near_duplicates(docs).where("kept").count() == 1


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    assert {r["root"] for r in components.connected_components(links).collect()} == {0, 100}


def test_a_reopened_index_knows_its_texts_and_repeats_named_batches(spark, scratch):
    docs = spark.createDataFrame([(i, f"text {i % 150}") for i in range(200)], "doc_id long, text string")
    first = digest_index.DigestIndex(spark, f"{scratch}/index", buckets=4)
    kept = first.add(docs, "monday").where("kept").count()
    # As a new session would: the catalog has forgotten the table, the files are there.
    spark.sql(f"DROP TABLE {first.name}")
    again = digest_index.DigestIndex(spark, f"{scratch}/index/")
    assert again.add(docs, "monday").where("kept").count() == kept == 150
    assert again.add(docs, "tuesday").where("kept").count() == 0
    assert again.table().count() == 150
