"""Duplicate removal against direct implementations on small random texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from reelcat.llm import line_runs, repeated_text, simhash
from reelcat.llm.suffix_array import suffix_array

ODD = [(3, None), (1, ""), (2, " \n\t"), (7, "same words here again"), (8, "same words here again"), (8, "same words here again"), (9, "é" * 5000)]


def test_suffix_array_sorts_suffixes():
    rng = random.Random(3)
    for _ in range(400):
        names = [rng.randint(1, rng.choice([1, 2, 5, 300])) for _ in range(rng.randint(0, 60))]
        assert suffix_array(np.array(names, np.int64)).tolist() == sorted(range(len(names)), key=lambda i: names[i:])


def plain_cut(rows, length):
    """Bytes kept when every string that also begins earlier is removed, by a dictionary of all strings."""
    seen, kept = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        removed = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                removed[i : i + length] = b"\1" * length
            seen.add(data[i : i + length])
        kept[doc_id] = bytes(b for b, r in zip(data, removed, strict=True) if not r), sum(map(len, bytes(removed).split(b"\0"))), len(bytes(removed).replace(b"\0", b" ").split())
    return kept


@pytest.mark.parametrize("crowded", [2, 5_000])
def test_cut_repeats_equals_a_dictionary_of_all_strings(documents, monkeypatch, crowded):
    monkeypatch.setattr(repeated_text, "CROWDED", crowded)
    rng = random.Random(crowded)
    passages = ["".join(rng.choice("abcdé ") for _ in range(rng.randint(90, 400))) for _ in range(12)]
    rows = [(i, "".join(p[rng.randint(0, 30) : rng.randint(60, 400)] for p in rng.choices(passages, k=rng.randint(0, 6)))) for i in range(60)]
    rows += [(60, None), (61, "a" * 700), (62, "b" + "a" * 300), (63, "ab" * 200), (64, rows[5][1]), (65, "x" * 100), (66, "x" * 99)]
    found = repeated_text.cut_repeats(documents(rows), length=100).select("document.doc_id", "kept", "n_removed", "n_spans").collect()
    assert {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in found} == plain_cut(rows, 100)


def test_cut_repeats_on_odd_rows(documents):
    found = repeated_text.cut_repeats(documents([*ODD, (None, "z" * 150)]), whole_characters=True)
    assert found.count() == len(ODD) + 1
    assert all(bytes(r.kept).decode() is not None for r in found.collect())
    assert repeated_text.cut_repeats(documents([])).count() == 0


def test_cut_repeats_keeps_the_first_place_of_a_repeated_row(documents):
    rng = random.Random(11)
    shared, ends = "".join(rng.choices("abcdefgh ", k=300)), ["".join(rng.choices("abcdefgh ", k=60)) for _ in range(2)]
    first, near = shared + ends[0], shared + ends[1]
    found = repeated_text.cut_repeats(documents([(1, first), (1, first), (2, near)])).select("document.doc_id", "kept").collect()
    assert sorted((r.doc_id, bytes(r.kept).decode()) for r in found) == [(1, first), (1, first), (2, ends[1])]


def plain_fingerprint(text, shingle):
    words = (text or "").encode().lower().split()
    parts = [b" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_groups_equal_all_pairs(documents, monkeypatch):
    rng = random.Random(5)
    base = [rng.getrandbits(64) for _ in range(20)]
    prints = {i: rng.choice(base) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))) for i in range(150)}
    monkeypatch.setattr(simhash, "fingerprints", lambda frame, _: frame.selectExpr("doc_id", "cast(text as bigint) as fingerprint"))
    found = simhash.near_groups(documents({i: str(f - (f >> 63 << 64)) for i, f in prints.items()}))
    group = {i: i for i in prints}
    for _ in range(20):
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found.collect()} == {i: (f"{prints[i]:016x}", group[i]) for i in prints}


def test_fingerprints_of_texts(documents):
    rows = [*ODD, (20, "One two"), (21, "one TWO three four"), (22, "ÀB c\x0bd e\x85f g h")]
    found = simhash.near_groups(documents(rows)).collect()
    assert sorted((r.doc_id, r.fingerprint) for r in found) == sorted((i, f"{plain_fingerprint(t, 3):016x}") for i, t in rows)
    assert {r.component_id for r in found if r.doc_id in (1, 2, 3)} == {1}
    assert simhash.near_groups(documents([])).count() == 0


def test_keep_one_leaves_other_documents_alone(documents):
    kept = simhash.keep_one(documents([(5, "a b c d"), (4, "a b c d"), (6, "quite another text"), (None, "a b c d")]))
    assert sorted((r.doc_id or 0, r.text, r.score) for r in kept.collect()) == [(0, "a b c d", "x"), (4, "a b c d", "x"), (6, "quite another text", "x")]


def plain_lines(rows, run):
    seen, kept = {}, {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        lines = (text or "").split("\n")
        full = [i for i, line in enumerate(lines) if line.strip()]
        gone = set()
        for j in range(len(full) - run + 1):
            name = tuple(lines[i].strip(" ") for i in full[j : j + run])
            if name in seen:
                gone.update(full[j : j + run])
            seen.setdefault(name, doc_id)
        kept[doc_id] = "\n".join(line for i, line in enumerate(lines) if i not in gone) if text is not None else None
    return kept


def test_line_runs_equal_a_dictionary_of_all_runs(documents):
    rng = random.Random(8)
    rows = [(i, "\n".join(rng.choice(["a", "b", "c", "d", "e", "", "  "]) for _ in range(rng.randint(0, 14)))) for i in range(40)]
    rows += [(40, None), (41, ""), (42, "long\n" * 3000), (43, rows[3][1])]
    found = line_runs.drop_repeated_runs(documents(rows), run=3, count="deleted").collect()
    assert {r.doc_id: r.text for r in found} == plain_lines(rows, 3)
    assert all(r.score == "x" for r in found)
    assert line_runs.drop_repeated_runs(documents([])).count() == 0


def test_runs_are_found_by_their_fingerprints_alone(documents, monkeypatch):
    text = "\n".join("abcdefgh")
    deleted = lambda: sorted((r.doc_id, r.deleted) for r in line_runs.drop_repeated_runs(documents([(1, text), (2, text)]), count="deleted").collect())
    assert deleted() == [(1, 0), (2, 8)]
    every = line_runs.selected
    monkeypatch.setattr(line_runs, "selected", lambda run, words: line_runs.F.slice(every(run, words), 1, 1))
    assert 0 < deleted()[1][1] < 8


def test_long_runs_of_one_or_two_lines(documents):
    long, half, other = (" ".join(f"{name}{i}" for i in range(n)) for name, n in (("a", 50), ("b", 25), ("c", 25)))
    chinese = "".join(chr(0x4E00 + i) for i in range(50))
    rows = {1: f"{long}\nx", 2: f"y\n{long}", 3: f"{half}\n{other}", 4: f"{half}\n \n{other}\nz", 5: half, 6: f"w\n{other}", 7: chinese, 8: chinese}
    found = {r.doc_id: (r.text, r.deleted) for r in line_runs.drop_repeated_runs(documents(rows), count="deleted").collect()}
    changed = {2: ("y", 1), 4: (" \nz", 2), 8: ("", 1)}
    assert found == {i: changed.get(i, (text, 0)) for i, text in rows.items()}


def test_line_runs_in_unlabelled_and_repeated_rows(documents):
    text = "one\ntwo\nthree"
    kept = line_runs.drop_repeated_runs(documents([(None, text), (1, text), (2, text), (2, text)])).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, text), (1, ""), (2, ""), (2, "")]
