"""Line removal against comparing all pairs of lines."""

from __future__ import annotations

import random

import pytest

from leadsync.llm import line_dedup


def _without_repeats(rows, similarity=0.8):
    seen, out = [], {}
    for key, text in sorted(rows, key=lambda r: r[0]):
        stays = []
        for line in (text or "").split("\n"):
            words = set(line.encode().split())
            repeated = any(len(words & other) >= similarity * len(words | other) - 1e-9 for other in seen if words)
            seen += [words] if words else []
            stays += [] if repeated else [line]
        out[key] = None if text is None else "\n".join(stays)
    return out


def test_removal_equals_comparing_all_lines(docs_of):
    random.seed(4)
    words = [f"w{int(random.paretovariate(0.6))}" for _ in range(4000)]
    lines = [" ".join(random.sample(words, n)) for n in (1, 2, 4, 5, 9, 15, 30, 60) for _ in range(6)]
    texts = [None, "", "\n \n", "one line\none line"]
    for _ in range(80):
        made = []
        for line in random.choices(lines, k=5):
            own = line.split()
            for _ in range(random.randrange(1 + len(own) // 5)):
                own[random.randrange(len(own))] = random.choice(words)
            made.append(" ".join(own))
        texts.append("\n".join([*made, ""]))
    rows = [(i * 3, t) for i, t in enumerate(texts)]
    got = line_dedup.drop_repeated_lines(docs_of(rows))
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars", "length"]
    assert {r.doc_id: r.text for r in got.collect()} == _without_repeats(rows)


def test_odd_rows(docs_of):
    same = "a b c d e f"
    # rows without a key are earliest; equal rows are one document; a shared key doesn't mix up texts
    rows = [(None, same), (1, same), (2, "x y z\nq"), (2, "x y z\nq"), (3, "r s\n" + same), (3, same + "\nr s t u")]
    got = sorted((r.doc_id or 0, r.text) for r in line_dedup.drop_repeated_lines(docs_of(rows)).collect())
    assert got == [(0, same), (1, ""), (2, "x y z\nq"), (2, "x y z\nq"), (3, "r s"), (3, "r s t u")]
    assert line_dedup.drop_repeated_lines(docs_of(rows).limit(0)).count() == 0


def test_similar_lines_share_a_pair_of_first_words():
    # every size of two sets of similarity 0.8 or more, with the words that differ spread in many ways
    random.seed(8)
    for _ in range(20_000):
        common = random.randrange(1, 60)
        differing = random.randrange(common // 4 + 1)
        own = random.randrange(differing + 1)
        order = [0] * common + [1] * own + [2] * (differing - own)
        random.shuffle(order)
        sides = [[i for i, side in enumerate(order) if side in (0, mine)] for mine in (1, 2)]
        pairs = []
        for words in sides:
            missing = int(len(words) * 0.2 + 1e-9)
            first = missing + int((len(words) - missing) * 0.25 + 1e-9) + 1
            pairs.append(set(zip(words[:first], [*words[1:], None], strict=False)))
        assert pairs[0] & pairs[1]


def test_lines_that_meet_by_chance_are_not_fetched(spark, docs_of, tmp_path, monkeypatch):
    # each two lines share their two rarest words and little else
    random.seed(6)
    common = [f"c{i}" for i in range(60)]
    rows = [(i, " ".join([f"a{i // 2}", f"b{i // 2}", *random.sample(common, 18)])) for i in range(200)]
    monkeypatch.setattr(line_dedup, "fresh_dir", lambda *_: str(tmp_path / "steps"))
    assert line_dedup.repeated_lines(docs_of(rows)).count() == 0
    assert spark.read.parquet(str(tmp_path / "steps/met")).count() >= 200
    assert all(spark.read.parquet(str(tmp_path / f"steps/{name}-pairs")).count() == 0 for name in ("near", "rest"))


def test_less_similar_lines_are_refused(docs_of):
    with pytest.raises(ValueError, match="over 2/3"):
        line_dedup.repeated_lines(docs_of([(1, "a b")]), similarity=0.5)
