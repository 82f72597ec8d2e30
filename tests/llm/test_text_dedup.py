"""Near-duplicate documents, repeated lines and repeated byte strings against plain versions of their rules."""

import random
from collections import Counter
from hashlib import sha256

from starledger.llm.line_dedup import possible_pairs, without_repeated_lines
from starledger.llm.repeated_bytes import GRAM, merge_runs, read_run, sorted_runs, write_run, without_repeated_bytes
from starledger.llm.superminhash import near_duplicate_groups
from tests.llm import brute

SCHEMA = "doc_id long, text string, n_shingles string"


def texts(seed):
    """Made-up texts: copies, near copies of different closeness, and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(2, 7)))
    base = [[word() for _ in range(60)] for _ in range(4)]
    rows = [None, "", "  \t ", "one", "ONE", "two words", "a b c d e f", "x " * 400, "ab" * 300, "long " + "".join(word() for _ in range(3000))]
    for words in base:
        for edits in (0, 0, 1, 1, 2, 3, 9):
            new = list(words)
            for _ in range(edits):
                new[rng.randrange(60)] = word()
            rows.append(" ".join(new) + "\n" + " ".join(base[0][:12]) + "\nshared line\n")
    rng.shuffle(rows)
    return [(i * 3, t) for i, t in enumerate(rows)]


def test_near_duplicate_documents(spark):
    rows = texts(1)
    found = near_duplicate_groups(spark.createDataFrame([(i, t, "clash") for i, t in rows], SCHEMA)).collect()
    assert {tuple(r) for r in found} == brute.near_groups(rows) and len(found) == len(rows)


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    rows = texts(2)
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    for size, document in ((100, 0), (500, 50), (300, 300)):
        monkeypatch.setattr("starledger.llm.superminhash.BLOCK_SHINGLES", size)
        monkeypatch.setattr("starledger.llm.superminhash.DOCUMENT_SHINGLES", document)
        assert {tuple(r) for r in near_duplicate_groups(documents).collect()} == brute.near_groups(rows)


def test_documents_far_from_the_first_of_their_group_are_linked_by_others(spark, monkeypatch):
    monkeypatch.setattr("starledger.llm.superminhash.BLOCK_SHINGLES", 600)
    # Made up: each text has six words more than the one before, so only neighbours are similar enough.
    words = [f"w{i}" for i in range(400)]
    rows = [(i, " ".join(words[i * 6 : i * 6 + 90])) for i in range(40)]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in found} == brute.near_groups(rows) and {r["component_id"] for r in found} == {0}


def test_repeated_lines(spark):
    rows = texts(3)
    found = {r["doc_id"]: r["text"] for r in without_repeated_lines(spark.createDataFrame([(i, t, "clash") for i, t in rows], SCHEMA)).collect()}
    earlier, want = [], {}
    for i, text in rows:
        if text is None:
            want[i] = None
            continue
        kept = []
        for line in text.split("\n"):
            words = brute.shingles(line)
            if not any(brute.similar(words, other) for other in earlier):
                kept.append(line)
            earlier.append(words)
        left = "\n".join(kept)
        if len(kept) == len(text.split("\n")) or left.strip():
            want[i] = left
    assert found == want


def test_lines_with_a_changed_word_each_are_not_compared_whole(spark):
    # Of 29 shingles, 25 must be common. A changed word makes 5 that no other line has, and they come first.
    rows = [(1, 0, 29, 29, 5, 5), (2, 0, 29, 29, 6, 5), (3, 0, 29, 29, 4, 4), (4, 0, 29, 29, 4, 0), (4, 0, 29, 29, 5, 1), (5, 0, 40, 29, 0, 0)]
    pairs = spark.createDataFrame(rows, "id long, other long, size int, other_size int, at int, other_at int")
    assert sorted(r["id"] for r in possible_pairs(pairs).collect()) == [3, 4]


def test_a_copy_with_several_blank_lines_goes(spark):
    rows = [(1, "one line of six words here"), (2, "one line of six words here\n\n \t\n\u3000\n"), (3, "\n\n"), (4, "\n\nelse\none line of six words here")]
    found = {tuple(r) for r in without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {rows[0], rows[2], (4, "\n\nelse")}


def test_lines_without_doc_id_come_first(spark):
    words = [[f"{name}{i}" for i in range(40)] for name in "abc"]
    near = lambda i, end: " ".join([*words[i][:-1], end])
    without = [(None, near(0, "x")), (None, near(0, "x")), (None, near(1, "x") + "\nother"), (None, None)]
    rows = [(1, near(0, "y") + "\nkept"), (2, near(1, "x") + "\nalso kept"), (3, near(1, "z") + "\n" + near(2, "x")), (4, near(2, "y") + "\nlast")]
    found = without_repeated_lines(spark.createDataFrame(without + rows, "doc_id long, text string")).collect()
    want = [*without, (1, "kept"), (2, "also kept"), (3, near(2, "x")), (4, "last")]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, want))


def test_other_columns_may_have_any_name(spark):
    rows = [(1, "one line of six words here", 5, "a", 0), (2, "one line of six words here\nmore", 6, "b", 0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, cut int, Left string, _cut int")
    found = without_repeated_lines(documents)
    assert found.columns == documents.columns and {tuple(r) for r in found.collect()} == {rows[0], (2, "more", 6, "b", 0)}


def test_repeated_bytes(spark):
    rows = texts(4)
    found = without_repeated_bytes(spark.createDataFrame([(i, t, "clash") for i, t in rows], SCHEMA)).collect()
    want = {(i, n, gone, spans, sha256(left).hexdigest()) for i, (n, gone, spans, left) in brute.without_repeats(rows).items()}
    assert {tuple(r) for r in found} == want and len(found) == len(rows)


def test_surroundings_of_a_common_passage_do_not_meet_in_one_place(spark, monkeypatch):
    monkeypatch.setattr("starledger.llm.repeated_bytes.COMMON", 20)
    monkeypatch.setattr("starledger.llm.repeated_bytes.PART", 100)
    # Made-up texts: one passage between words that differ, or that a few texts share.
    rng = random.Random(6)
    passage, others = " ".join(str(rng.random()) for _ in range(12)), ["".join(rng.choices("abcdef ", k=120)) for _ in range(40)]
    rows = [(i, others[i % 40] + passage + others[i * 7 % 31] + "a" * (i % 3 * 150)) for i in range(200)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    together = Counter(suffix[:GRAM] for r in sorted_runs(documents).collect() if r["entries"] and r["contents"] for _, suffix, *_ in read_run(r["entries"], r["contents"]))
    assert max(together.values(), default=0) <= 20
    want = {(i, n, gone, spans, sha256(left).hexdigest()) for i, (n, gone, spans, left) in brute.without_repeats(rows).items()}
    assert {tuple(r) for r in without_repeated_bytes(documents).collect()} == want


def test_merged_runs_are_sorted_and_know_their_common_prefixes():
    rng = random.Random(5)
    for n in (1, 2, 3, 7):
        runs = [sorted((bytes(rng.choices(b"ab", k=rng.randint(0, 9))), b"left", i, j) for j in range(rng.randint(0, 40))) for i in range(n)]
        merged = list(merge_runs([read_run(*write_run(run)) for run in runs]))
        assert sorted(e[1:] for _, e in merged) == sorted(x for run in runs for x in run)
        before = b""
        for common, (_, suffix, *_) in merged:
            assert suffix >= before and suffix[:common] == before[:common] and suffix[common : common + 1] != (before[common : common + 1] or b"-")[:1] or suffix == before
            before = suffix


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    for operator in (near_duplicate_groups, without_repeated_lines, without_repeated_bytes):
        assert operator(none).collect() == []
