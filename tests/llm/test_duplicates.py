"""Near-duplicate operators against brute force over all pairs."""

import random

import xxhash

from tests.llm.conftest import WORD
from wardline.llm.components import connected_components
from wardline.llm.line_dedup import remove_repeated_lines
from wardline.llm.simhash import link, near_duplicates


def _smallest(n, linked):
    """The smallest index reachable from each of ``n`` items."""
    label = list(range(n))
    changed = True
    while changed:
        changed = False
        for a in range(n):
            for b in range(n):
                if linked(a, b) and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_components_of_a_random_graph(spark):
    chance = random.Random(4)
    edges = [(chance.randrange(120), chance.randrange(120)) for _ in range(90)] + [(0, i) for i in range(60, 90)]
    both = {*edges, *((b, a) for a, b in edges)}
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = _smallest(120, lambda a, b: (a, b) in both)
    assert got == {n: want[n] for n in {x for a, b in edges if a != b for x in (a, b)}}


def test_links_connect_what_lies_within_three_bits(spark):
    chance = random.Random(5)
    prints = [chance.getrandbits(64) for _ in range(6)]
    for _ in range(60):
        flips = sum(1 << b for b in chance.sample(range(64), chance.randrange(1, 6)))
        prints.append(chance.choice(prints) ^ flips)
    prints = sorted(set(prints))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    edges = link(spark.createDataFrame([(p,) for p in signed], "fp long")).collect()
    pairs = {frozenset((signed.index(r.a), signed.index(r.b))) for r in edges}
    near = [[(a ^ b).bit_count() <= 3 for b in prints] for a in prints]
    assert all(near[min(p)][max(p)] for p in pairs)
    assert _smallest(len(prints), lambda a, b: near[a][b]) == _smallest(
        len(prints), lambda a, b: frozenset((a, b)) in pairs)


def test_fingerprints_and_groups(odd_docs, no_docs):
    def fingerprint(text):
        words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))

    rows = near_duplicates(odd_docs).collect()
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    assert len(rows) == 14
    assert all(r.fingerprint == f"{fingerprint(texts[r.doc_id]):016x}" for r in rows)
    groups = {r.doc_id: r.component_id for r in rows}
    assert groups[2] == groups[None] == 1 and groups[5] == groups[6] == 4 and groups[8] == 8
    assert near_duplicates(no_docs).count() == 0


def test_lines_go_if_an_earlier_one_is_within_one_edit(spark):
    chance = random.Random(6)
    lines = ["".join(chance.choice("abc ") for _ in range(chance.randrange(30, 36))).replace(" ", "x") for _ in range(8)]
    texts = []
    for _ in range(25):
        text = []
        for _ in range(4):
            line = list(chance.choice(lines))
            for _ in range(chance.randrange(3)):
                at = chance.randrange(len(line))
                line[at:at + chance.randrange(2)] = chance.choice(["", "q", "é"])
            text.append("".join(line))
        texts.append("\n".join(text))

    def within_one(a, b):
        if abs(len(a) - len(b)) > 1:
            return False
        same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        return a[same + (len(a) >= len(b)):] == b[same + (len(b) >= len(a)):]

    earlier, want = [], []
    for text in texts:
        kept = []
        for line in text.split("\n"):
            if not any(line == e or min(len(line), len(e)) >= 30 and within_one(line, e) for e in earlier):
                kept.append(line)
            earlier.append(line)
        want.append("\n".join(kept))
    rows = remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r.text for r in sorted(rows)] == want


def test_short_lines_go_if_they_repeat_exactly(spark):
    texts = ["Menu\n\nAll rights reserved.\n \t\n}", "Menu\n\nAll rights reserved!\n \t\n}\nMenu", "All rights reserved."]
    rows = remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [(r.text, r.removed_lines) for r in sorted(rows)] == [
        (texts[0], 0), ("\nAll rights reserved!\n \t", 3), ("", 1)]


def test_line_dedup_of_odd_rows(odd_docs, no_docs):
    rows = remove_repeated_lines(odd_docs).collect()
    assert len(rows) == 14
    text = {r.doc_id: r.text for r in rows}
    assert text[2] == "" and text[4] is None and text[10] == "short line" and text[None].startswith("the cat")
    assert remove_repeated_lines(no_docs).count() == 0
