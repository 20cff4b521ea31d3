"""Repaired conversations against a plain search through all edits.  All chat turns are made up for the tests."""

import hashlib
import heapq
import random

from cohortlens.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, edit string, place int"
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}


def plain_faults(turns):
    seen, out = set(), []
    for _, role, text in turns:
        body = (text or "").rstrip(" \t\n\v\f\r")
        out.append("blank" if not body else "duplicate" if (role, text) in seen else None if body[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def plain_repair(turns):
    """Cost, edits and repaired turns of the cheapest repair, by search in order of cost, then edits."""
    faults, done, ways = plain_faults(turns), set(), [(0, "", 0, "", ())]
    while True:
        cost, edits, i, at, kept = heapq.heappop(ways)
        if i == len(turns) and at in ("", "a"):
            return cost, edits, "\n".join(kept)
        if (i, at) in done:
            continue
        done.add((i, at))
        to = NEXT[at]
        heapq.heappush(ways, (cost + 2, edits + "I", i, to, (*kept, ROLES[to] + ":")))
        if i < len(turns):
            _, role, text = turns[i]
            heapq.heappush(ways, (cost + 3, edits + "D", i + 1, at, kept))
            if faults[i] in (None, "truncated"):
                cost += faults[i] == "truncated"
                heapq.heappush(ways, (cost + 2, edits + "R", i + 1, to, (*kept, f"{ROLES[to]}:{text}")))
                if role and (role[0] == to or (at, role[0]) == ("", "s")):
                    heapq.heappush(ways, (cost, edits + "K", i + 1, role[0], (*kept, f"{role}:{text}")))


def frame(spark, talks):
    rows = [(k, *turn, "x", 0) for k, talk in enumerate(talks) for turn in talk]
    random.Random(3).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


def in_order(talk):
    return sorted(talk, key=lambda t: tuple((x is not None, x if x is not None else 0) for x in t))


def test_repairs_match_a_plain_search(spark):
    r = random.Random(4)
    roles = ("system", "user", "user", "assistant", "assistant", "tool", None)
    texts = ("Yes.", "No!", "Why?  \n", "and then", "", None, " \t", "One.", "Two.", "Three.", "Four")
    talks = [[(r.choice((None, *range(9))), r.choice(roles), r.choice(texts)) for _ in range(r.randint(1, 9))] for _ in range(200)]
    got = {x.conv_id: x for x in conversations.report(conversations.repair(frame(spark, talks))).collect()}
    assert len(got) == len(talks)
    for k, talk in enumerate(talks):
        talk, row = in_order(talk), got[k]
        cost, edits, kept = plain_repair(talk)
        assert (row.cost, row.audit, row.repaired_sha256) == (cost, edits, hashlib.sha256(kept.encode()).hexdigest())
        faults, numbers = plain_faults(talk), {t for t, _, _ in talk if t is not None}
        assert [row.blank, row.duplicate, row.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert row.illegal == sum((a[1] or "")[:1] + (b[1] or "")[:1] not in ("su", "ua", "au") for a, b in zip(talk, talk[1:]))


def test_a_conversation_longer_than_many_batches(spark):
    talk = [(k, ("user", "assistant")[k % 2], f"Line {k}.") for k in range(60_000)]
    talk[30_001] = (30_001, "user", "Line again.")
    turns = conversations.repair(frame(spark, [talk, talk[:3]]).withColumn("conv_id", conversations.F.col("conv_id") - 1)).cache()
    edits = {(t.conv_id, t.edit): t["count"] for t in turns.groupBy("conv_id", "edit").count().collect()}
    assert edits == {(-1, "K"): 59_999, (-1, "R"): 1, (0, "K"): 3, (0, "I"): 1}
    changed = turns.where("edit = 'R'").first()
    assert (changed.position, changed.given_role, changed.role, changed.text) == (30_002, "user", "assistant", "Line again.")
    assert turns.where("edit = 'I'").first().role == "assistant"


def test_choices_beyond_one_block_come_back_in_reverse(monkeypatch):
    monkeypatch.setattr(conversations._Choices, "BLOCK", 8)
    stack, plain, r = conversations._Choices(), [], random.Random(5)
    for _ in range(2000):
        if plain and r.random() < 0.45:
            assert stack.pop() == plain.pop()
        else:
            plain.append(r.randrange(256))
            stack.push(plain[-1])
        assert bool(stack) == bool(plain)


def test_rows_without_an_id_and_no_rows(spark):
    rows = frame(spark, [[(1, "user", "Hello.")]])
    lost = rows.withColumn("conv_id", conversations.F.lit(None).cast("long"))
    got = conversations.report(conversations.repair(rows.union(lost))).collect()
    assert sorted((r.conv_id is None, r.audit) for r in got) == [(False, "KI"), (True, "KI")]
    assert conversations.report(conversations.repair(rows.limit(0))).count() == 0
