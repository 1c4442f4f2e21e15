"""Conversation repair against a search over all edits, with odd rows and split conversations. All turns are made up."""

import hashlib
import heapq
import random

import pytest

from salescope.llm import dialogues

BLANKS = " \t\n\x0b\f\r"


def _plain(rows):
    """Report of one conversation by a cheapest-first search over edit sequences."""
    rows = sorted(((t is not None, t or 0, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows))
    turns = {t for known, t, _, _ in rows if known}
    seen, marks, counts = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0, None: 0}
    for _, _, role, text in rows:
        end = text.rstrip(BLANKS)
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else None
        counts[fault] += 1
        seen.add((role, text))
        marks.append((role, text, fault))
    initials = [role[:1] for role, _, _ in marks]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, state, out = heapq.heappop(heap)  # cheapest first, then the smallest letters
        if i == len(marks) and state in ("", "a"):
            text = "\n".join(f"{r}:{t}" for r, t in out)
            return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, counts["blank"], counts["duplicate"], counts["truncated"],
                    illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest())
        if (i, state, audit) in done or len(audit) > 2 * len(marks) + 2:
            continue
        done.add((i, state, audit))
        nxt = "assistant" if state == "u" else "user"
        heapq.heappush(heap, (cost + 3, audit + "I", i, nxt[0], (*out, (nxt, ""))))
        if i < len(marks):
            role, text, fault = marks[i]
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, state, out))
            if fault not in ("blank", "duplicate"):
                more = 3 if fault else 0
                heapq.heappush(heap, (cost + more + 3, audit + "R", i + 1, nxt[0], (*out, (nxt, text))))
                if role[:1] == nxt[0] or (role[:1] == "s" and state == ""):
                    heapq.heappush(heap, (cost + more, audit + "K", i + 1, role[:1], (*out, (role, text))))


def _conversations():
    rng = random.Random(5)
    texts = ["Yes.", "No!", "Well", "So?  \n", "", " \t", None, "Then.\x00", "é…", "Fine. "]
    found = {0: [(None, None, None)], 1: [(3, "system", "Be kind.")], 2: [(1, "user", "Hi."), (2, "assistant", "Hello.")] * 2}
    for conv in range(3, 150):
        found[conv] = [(rng.choice((None, i, i, i, i // 2)), rng.choice(("user", "assistant", "assistant", "user", "system", "tool", None, "")), rng.choice(texts))
                       for i in range(rng.randrange(1, 7))]
    return found


@pytest.mark.parametrize("bits", [0, 1, 12])  # 0 and 1 cut every conversation into pieces
def test_equals_search_over_all_edits(spark, monkeypatch, bits):
    monkeypatch.setattr(dialogues, "PIECE_BITS", bits)
    found = _conversations()
    rows = spark.createDataFrame([(c, *r, "x") for c, rs in found.items() for r in rs] + [(None, 1, "user", "Hi.", "x")],
                                 "conv_id bigint, turn bigint, role string, text string, conv string")
    got = {r[0]: tuple(r[1:]) for r in dialogues.reports(rows).collect()}
    assert got == {c: _plain(rs) for c, rs in found.items()}


def test_repaired_rows_have_the_reported_digest(spark):
    rows = spark.createDataFrame([(c, *r) for c, rs in _conversations().items() for r in rs], "conv_id bigint, turn bigint, role string, text string")
    digests = {r.conv_id: r.repaired_sha256 for r in dialogues.reports(rows).collect()}
    lines = {c: [] for c in digests}
    for r in sorted(dialogues.repaired(rows).collect()):
        assert len(lines[r.conv_id]) == r.place
        lines[r.conv_id].append(f"{r.role}:{r.text}")
    assert {c: hashlib.sha256("\n".join(found).encode()).hexdigest() for c, found in lines.items()} == digests


def test_one_long_conversation_and_no_rows(spark):
    turns = spark.range(20_000).selectExpr("7L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat(id, '.') text")
    report = dialogues.reports(turns).first()
    assert (report.cost, report.audit, report.illegal, report.gaps) == (0, "K" * 20_000, 0, 0)
    assert dialogues.reports(turns.limit(0)).count() == dialogues.repaired(turns.limit(0)).count() == 0
