"""Repairing conversations against a search through all possible edits."""

import hashlib
import heapq
import random

from searchpulse.llm.conversations import repair_conversations, repair_report, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, fault int, extra string"
MAY_FOLLOW = {"": "su", "s": "u", "u": "a", "a": "u"}


def faults(turns):
    seen, found = set(), []
    for _, role, text in turns:
        end = text.strip(" \t\n\v\f\r")[-1:]
        found.append("blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest_repair(turns):
    """Cost, letters of the edits and lines of the cheapest repair, found by Dijkstra's algorithm."""
    found, heap, done = faults(turns), [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, lines = heapq.heappop(heap)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(turns) and last in ("", "a"):
            return cost, audit, "\n".join(lines)
        ways = [(2, "I", i, r, f"{r}:") for r in ("user", "assistant")]
        if i < len(turns):
            _, role, text = turns[i]
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, last, lines))
            if found[i] not in ("blank", "duplicate"):
                more = found[i] == "truncated"
                ways += [(more, "K", i + 1, role, f"{role}:{text}")] + [(2 + more, "R", i + 1, r, f"{r}:{text}") for r in ("user", "assistant")]
        for extra, edit, to, role, line in ways:
            if role[:1] and role[0] in MAY_FOLLOW[last]:
                heapq.heappush(heap, (cost + extra, audit + edit, to, role[0], (*lines, line)))


def expected(turns):
    turns = sorted(((n, " " if r is None else r, " " if t is None else t) for n, r, t in turns), key=lambda x: (x[0] is not None, x[0] or 0, x[1], x[2]))
    found, numbers = faults(turns), {n for n, _, _ in turns if n is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit, text = cheapest_repair(turns)
    return gaps, *(found.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest()


def made_up_conversations():
    """Short made-up turns with every kind of fault."""
    draw = random.Random(8)
    role = lambda: draw.choice(["user", "assistant"] * 4 + ["system", "tool", "", None])
    text = lambda: draw.choice(["Yes.", "No", "", " \n", None, "Why?", "So. ", "é", "Go!", "a.b"])
    chats = {i: [(draw.choice([None, *range(9)]), role(), text()) for _ in range(draw.randint(1, 9))] for i in range(250)}
    chats[1000] = [(2**60 + i, "user" if i % 2 else "assistant", f"Turn {i}.") for i in range(3)] + [(None, "user", "First.")]
    return chats


def rows(chats):
    return [(c, n, r, t, 1, "x") for c, turns in chats.items() for n, r, t in turns]


def test_repairs_are_the_cheapest_and_reported_in_full(spark):
    chats = made_up_conversations()
    turns = spark.createDataFrame(rows(chats), SCHEMA).repartition(5)
    got = {c: tuple(r) for c, *r in repair_report(repair_conversations(turns)).collect()}
    assert got == {c: expected(t) for c, t in chats.items()}


def test_state_is_carried_across_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        chats = {5: [(i, "user" if i % 3 else "assistant", f"Turn {i}" + "." * (i % 5)) for i in range(200)], 6: [(0, "user", "Hi.")]}
        got = {c: tuple(r) for c, *r in repair_report(repair_conversations(spark.createDataFrame(rows(chats), SCHEMA))).collect()}
        assert got == {c: expected(t) for c, t in chats.items()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_repaired_conversations_need_no_further_edits(spark):
    chats = {c: [t for t in turns if t[1] in ("user", "assistant")] for c, turns in made_up_conversations().items()}
    repaired = repaired_turns(repair_conversations(spark.createDataFrame(rows(chats), SCHEMA)))
    by_chat = {}
    for c, _, role, _ in repaired.collect():
        by_chat.setdefault(c, []).append(role)
    assert by_chat and all(r == ["user", "assistant"] * (len(r) // 2) for r in by_chat.values())


def test_no_conversations_and_a_null_id(spark):
    assert repair_report(repair_conversations(spark.createDataFrame([], SCHEMA))).collect() == []
    # Made-up turns without a conversation id.
    one = spark.createDataFrame([(None, 1, "user", "Hi.", 0, ""), (None, 2, "assistant", "Hello.", 0, "")], SCHEMA)
    (r,) = repair_report(repair_conversations(one)).collect()
    assert (r["conv_id"], r["cost"], r["audit"]) == (None, 0, "KK")


def test_all_turns_of_a_conversation_are_shuffled_once(spark):
    plan = repair_report(repair_conversations(spark.createDataFrame([], SCHEMA)))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
