"""Repetition rules, importance resampling and conversation repair against plain Python, on small rows made up for the tests."""

import hashlib
import heapq
import math
import random
import re
import zlib
from collections import Counter

import pytest

from candela.llm.dialogues import repair_edits, repair_report
from candela.llm.importance import resample
from candela.llm.repetition import judge_repetition

ODD = [None, "", " \n\t", "one", "a a a a a a a a a a a a", "é\n\né\né", "x<#>$ | % & *", "No.\nNo.\n no.\nNo.", "  \u0085b", "A" * 5000 + " b",
       "日本語テスト" * 40 + " x", "the end " * 900]


def word(r: random.Random) -> str:
    return "".join(r.choices("abcdeé", k=r.randint(1, 5)))


def texts() -> list:
    r = random.Random(11)
    line = [" ".join(word(r) for _ in range(r.randint(1, 12))) for _ in range(60)]
    return ODD + ["\n".join(r.choices(line, k=r.randint(1, 30))) for _ in range(40)] + [" ".join(word(r) for _ in range(n)) for n in (9, 10, 19, 20, 400)] * 2


def documents(spark, rows):
    """The texts with ids and columns named like some that the operators use inside."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(rows)], "doc_id bigint, text string, line string, rank int")


def test_repetition_is_measured_like_by_hand(spark):
    rows = texts()
    got = {r.doc_id: r for r in judge_repetition(documents(spark, rows)).collect()}
    for i, text in enumerate(rows):
        words, lines = re.findall(r"[^\x20\x09-\x0D]+", text or ""), [x for x in (text or "").split("\n") if x.strip(" \t\x0b\x0c\r")]
        runs = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        repeated = {k + j for k in range(len(words) - 4) if runs[tuple(words[k:k + 5])] > 1 for j in range(5)}
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert tuple(got[i])[1:6] == want
        assert got[i].base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    assert judge_repetition(documents(spark, [])).isEmpty()


def test_repeated_passages_lines_and_clean_texts_are_told_apart(spark):
    r = random.Random(2)
    clean, passage = [word(r) + str(i) for i in range(300)], [word(r) + "." for _ in range(12)]
    # Too few words for a repeated run, but many characters.
    long_line = " ".join(word(r) * 12 for _ in range(4))
    found = judge_repetition(documents(spark, [" ".join(clean), " ".join(clean[:60] + passage + clean[60:90] + passage), (long_line + "\n") * 2 + "\n".join(clean[:20])])).collect()
    assert [(x.base_failed, x.kept) for x in sorted(found)] == [(False, True), (True, False), (False, False)]


def test_resampling_follows_its_formulas(spark):
    rows, target = texts(), ["abc de\nabc de", None, "A b a b"]
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(low))
        return len(words), [zlib.crc32(f.encode()) % 10000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]

    all_features = [features(t) for t in rows]
    corpus, wanted = (Counter(b for _, f in x for b in f) for x in (all_features, map(features, target)))
    total, sought = corpus.total(), wanted.total()
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (total + 10000) / ((corpus[b] + 1) * (sought + 10000))))
    expected = []
    for i, (n, f) in enumerate(all_features):
        weight = sum(map(gain, f)) // len(f) if f else 0
        noise = (int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        expected.append([i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log(noise))), None])
    order = sorted((i for i, (n, _) in enumerate(all_features) if n >= 20), key=lambda i: (-expected[i][3], i))
    for rank, i in enumerate(order[:25 * len(order) // 100], 1):
        expected[i][4] = rank
    got = resample(documents(spark, rows), documents(spark, target)).orderBy("doc_id").collect()
    assert [list(r) for r in got] == expected
    assert resample(documents(spark, []), documents(spark, [])).isEmpty()


def cheapest(rows):
    """Counts, cost, edits and repaired turns by trying all edits in order of their cost."""
    seen, faults = set(), []
    for row in rows:
        said = re.findall(r"[^\x20\x09-\x0D]", row[1])
        faults.append("blank" if not said else "duplicate" if row in seen else "truncated" if said[-1] not in ".!?" else None)
        seen.add(row)
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    names, heap, done = {"u": "user", "a": "assistant"}, [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, out = heapq.heappop(heap)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(rows) and last in ("", "a"):
            break
        given = [r for r in follows[last] if r in names]
        moves = [(3, "I", 0, r, f"{names[r]}:") for r in given]
        if i < len(rows):
            (role, text), more = rows[i], 3 * (faults[i] == "truncated")
            moves.append((4, "D", 1, last, None))
            if faults[i] in (None, "truncated"):
                moves += [(3 + more, "R", 1, r, f"{names[r]}:{text}") for r in given]
                moves += [(more, "K", 1, role[0], f"{role}:{text}")] if role[:1] and role[0] in follows[last] else []
        for price, edit, ahead, r, line in moves:
            heapq.heappush(heap, (cost + price, audit + edit, i + ahead, r, out if line is None else (*out, line)))
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, audit, "\n".join(out)


@pytest.mark.parametrize("least_block", [2, 256])
def test_conversations_get_the_cheapest_repair(spark, least_block):
    # Made-up chats with roles and texts in any order, whole or damaged.
    r = random.Random(5)
    chats = {c: [(r.choice(["user", "assistant", "assistant", "user", "system", "tool", ""]), r.choice(["Yes.", "No!", "Why", " ", "a\nb?", f"So {i}.", f"Or {i}"]))
                 for i in range(r.choice([1, 2, 5, 9, 40]))] for c in range(60)}
    rows = [(c, 2 * i, role, text, 0) for c, turns in chats.items() for i, (role, text) in enumerate(turns)]
    rows += [(100, None, None, None, 0), (100, None, "user", "Hi.", 0)]
    chats[100], chats[101] = [("", ""), ("user", "Hi.")], []
    schema = "conv_id bigint, turn bigint, role string, text string, step int"
    table = spark.createDataFrame(rows, schema)
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id bigint")
    got = {x.conv_id: x for x in repair_report(table, ids, least_block).collect()}
    assert len(got) == len(chats)
    for c, turns in chats.items():
        *counts, repaired = cheapest(turns)
        gaps = max(0, len(turns) - 1) if c < 100 else 0
        assert tuple(got[c]) == (c, gaps, *counts, hashlib.sha256(repaired.encode()).hexdigest())


def test_repaired_turns_come_with_their_edits(spark):
    turns = [(1, 0, "user", "Hi."), (1, 1, "user", "Hello."), (1, 2, "user", "Hello.")]
    table = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    edits = [tuple(r)[3:] for r in repair_edits(table).orderBy("place", "step").collect()]
    assert edits == [("K", "user", "Hi.", "user", None), ("R", "assistant", "Hello.", "user", None), ("D", None, None, "user", "duplicate")]
    assert repair_edits(table.limit(0)).isEmpty()
