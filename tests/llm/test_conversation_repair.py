"""Repaired conversations, against a search through all edits of chat turns made up for the tests."""

import hashlib
import heapq
import random
import re

from shoplake.llm.conversation_repair import block_tables, repair_conversations, repair_report

SOUND = re.compile("(s?(ua)+)?")
TURNS = "conv_id long, turn long, role string, text string, k string, at int"


def cheapest(rows):
    """(cost, edits, turns) by trying the cheapest and then ASCII-least edits first."""
    queue = [(0, "", 0, ())]
    seen = set()
    while queue:
        cost, edits, at, out = heapq.heappop(queue)
        roles = "".join(r[:1] or " " for r, _ in out)
        if at == len(rows) and SOUND.fullmatch(roles):
            return cost, edits, out
        place = (at, roles[-1:], len(roles) % 2, len(edits) if at == len(rows) else -1)
        if not re.match("(s?(ua)*u?)?$", roles) or (place in seen and at < len(rows)):
            continue
        seen.add(place)
        if len(out) < 2 * len(rows) + 2:
            for role in ("user", "assistant"):
                heapq.heappush(queue, (cost + 3, edits + "I", at, (*out, (role, ""))))
        if at < len(rows):
            role, text, fault = rows[at]
            heapq.heappush(queue, (cost + 4, edits + "D", at + 1, out))
            if fault in ("", "truncated"):
                extra = 3 * bool(fault)
                heapq.heappush(queue, (cost + extra, edits + "K", at + 1, (*out, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(
                        queue, (cost + extra + 3, edits + "R", at + 1, (*out, (new, text))))


def expected(rows):
    """One conversation's report row without its key."""
    rows = sorted(((t is not None, t or 0, r or "", x or "") for t, r, x in rows))
    turns = {t for known, t, _, _ in rows if known}
    seen, judged = set(), []
    for _, _, role, text in rows:
        ends = re.findall("[^ \t-\r]", text)
        fault = ("blank" if not ends else "duplicate" if (role, text) in seen
                 else "truncated" if ends[-1] not in ".!?" else "")
        seen.add((role, text))
        judged.append((role, text, fault))
    roles = [r[:1] for r, _, _ in judged]
    cost, edits, out = cheapest(judged)
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *(sum(f == name for _, _, f in judged) for name in ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])), cost, edits, digest,
    )


def made_up(n, seed=1):
    draw = random.Random(seed)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "No!", "Why?", "cut off", "cut\n", " \t", "", None, "Fine. ", "é。", "Yes."]
    out = []
    for conv in range(n):
        for turn in range(draw.randrange(1, 10)):
            turn = draw.choice([turn, turn, turn + 3, None])
            out.append((conv, turn, draw.choice(roles), draw.choice(texts) or draw.choice([None, ""])))
    return out


def test_report_matches_a_search_through_all_edits(spark):
    rows = made_up(250)
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], TURNS)
    got = {r[0]: tuple(r)[1:] for r in repair_report(frame).collect()}
    for conv in range(250):
        assert got[conv] == expected([r[1:] for r in rows if r[0] == conv]), conv


def test_repaired_turns_are_sound_and_hash_as_reported(spark):
    rows = [*made_up(40, 2), (None, 1, "user", "No key."), (None, 1, "user", "No key.")]
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], TURNS)
    report = {r.conv_id: r for r in repair_report(frame).collect()}
    turns = {}
    for r in sorted(repair_conversations(frame).collect(), key=lambda r: r.position):
        turns.setdefault(r.conv_id, []).append(r)
    assert set(turns) == set(report)
    for key, own in turns.items():
        assert "".join(r.edit for r in own) == report[key].audit
        left = [(r.role, r.text) for r in own if r.edit != "D"]
        assert SOUND.fullmatch("".join(r[:1] for r, _ in left))
        text = "\n".join(f"{r}:{t}" for r, t in left)
        assert hashlib.sha256(text.encode()).hexdigest() == report[key].repaired_sha256


def test_long_conversations_and_texts(spark):
    rows = [(1, n, ("user", "assistant")[n % 2], f"Turn {n}.") for n in range(25_001)]
    rows += [(2, 0, "user", "a" * 3_000_000), (2, 1, "assistant", "Done.")]
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], TURNS)
    got = {r.conv_id: r for r in repair_report(frame).collect()}
    assert (got[1].cost, got[1].audit) == (3, "K" * 25_001 + "I")
    assert (got[2].truncated, got[2].cost, got[2].audit) == (1, 3, "KK")
    assert repair_report(frame.limit(0)).collect() == []


def test_only_a_few_vectors_occur():
    assert len(block_tables().vectors) < 500
