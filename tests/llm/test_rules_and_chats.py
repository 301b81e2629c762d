"""Host rules and conversation collapse against plain Python."""

from __future__ import annotations

import random
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from leadsync.llm import conversations, host_rules


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from([b"a", b"b", b"c", b"d"]), max_size=40))
def test_repeated_windows(words):
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    assert host_rules.repeated_window_words(words) == len(covered)


def test_measures():
    assert host_rules.measure(None) == host_rules.measure("") == host_rules.measure(" \n\t") == (0, 0, 0, 0, 0)
    # a no-break space is part of a word; the line of blanks is no duplicate
    assert host_rules.measure("é\xa0é #x\n \n \ny|\ny|") == (4, 9, 3, 1, 0)


def test_bad_hosts_take_their_documents_along(docs_of):
    good = " ".join(f"word{i}" for i in range(20))
    rows, hosts = [], []
    for i in range(60):
        rows.append((i, good if i % 20 or i < 20 else "short"))
        hosts.append(["fine", "also", "more"][i % 3])
    for i in range(60, 100):
        rows.append((i, good if i == 60 else "short"))
        hosts.append("bad")
    rows += [(100, "short"), (101, good), (102, None), (None, good)]
    hosts += ["tiny", None, None, "fine"]
    kept = {r.doc_key: r.kept for r in host_rules.judge_documents(docs_of(rows, hosts)).collect()}
    assert kept[0] and kept[59] and kept[101] and kept[None]
    assert not kept[60] and not kept[61] and not kept[100] and not kept[102]
    assert host_rules.judge_documents(docs_of(rows, hosts).limit(0)).count() == 0


def test_small_equal_hosts_are_not_rejected_by_chance(docs_of):
    random.seed(5)
    good = " ".join(f"word{i}" for i in range(20))
    # made-up hosts of 1 to 3 documents, each of which fails with the same chance
    hosts = [f"h{i}" for i in range(400) for _ in range(1 + i % 3)]
    rows = [(i, random.choice([good, good, "short"])) for i in range(len(hosts))]
    judged = host_rules.judge_documents(docs_of(rows, hosts)).collect()
    assert all(r.kept != r.base_failed for r in judged)
    failed, counts = Counter(h for h, (_, t) in zip(hosts, rows, strict=True) if t == "short"), Counter(hosts)
    rates = [failed[h] / n for h, n in counts.items()]
    mean = sum(rates) / len(rates)
    a, b = host_rules.beta_prior(mean, sum((r - mean) ** 2 for r in rates) / len(rates), sum(1 / n for n in counts.values()) / len(rates))
    assert a + b > 20
    for r in judged:
        host = hosts[r.doc_key]
        assert abs(r.host_rate - (failed[host] + a) / (counts[host] + a + b)) < 1e-9


def test_snapshots_collapse_into_the_longest(spark):
    # made-up turns: 1 and 2 are snapshots of 3, 4 equals 3, 5 shares its first turn only, 6 is 1 in another role
    talk = [("user", "hi"), ("assistant", "hello"), ("user", None)]
    rows = [(c, i, r, t, "x") for c, n in ((1, 1), (2, 2), (3, 3), (4, 3)) for i, (r, t) in enumerate(talk[:n])]
    rows += [(5, 0, "user", "hi", "x"), (5, 1, "user", "other", "x"), (6, 0, "assistant", "hi", "x"), (None, 0, "user", "z", "x"), (3, 0, "user", "hi", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, prefix string")
    got = {r.conv_key: r for r in conversations.format_chats(turns).collect()}
    assert sorted(got) == [3, 5, 6]
    assert (got[3].n_turns, got[3].n_snapshots) == (3, 1)
    assert got[3].chat == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n<|im_start|>user\n<|im_end|>\n"
    assert conversations.format_chats(turns.limit(0)).count() == 0
