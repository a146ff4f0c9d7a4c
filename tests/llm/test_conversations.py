"""Conversation repair and the trie of beginnings against brute force, on small made-up conversations."""

import functools
import hashlib
import random
import re
from collections import defaultdict

import pytest

from callscope.llm import conversation_repair, prefix_trie

TURNS = "conv_id long, turn long, role string, text string"
SPACE = " \t\n\x0b\x0c\r"


def made_up_turns(seed, count):
    """Random conversations with nulls, ties, gaps and repeated rows; all texts are invented."""
    rng, rows = random.Random(seed), []
    for conv_id in range(count):
        for turn in range(rng.randint(1, 7)):
            role = rng.choice(["user", "assistant"] * 4 + ["system", "tool", None, ""])
            text = rng.choice(["Hi.", "Why?", "Well", "ok! ", "", " \t", None, "No.\n", "so"])
            row = (conv_id, rng.choice([turn, turn, turn, turn * 2, None]), role, text)
            rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


def by_conversation(rows):
    out = defaultdict(list)
    for conv_id, turn, role, text in rows:
        out[conv_id].append((turn, role or "", text or ""))
    order = [lambda t: (t[0] is not None, t[0] or 0, t[1], t[2])]
    return {conv_id: sorted(turns, key=order[0]) for conv_id, turns in out.items()}


def cheapest(turns, faults):
    """Cost, edits and result of the best repair, from all edits written out in full."""
    @functools.cache
    def best(at, state, inserted):
        options = [(0, "", ())] if at == len(turns) and state in ("", "pair") else []
        wanted = "assistant" if state == "user" else "user"
        behind = "pair" if state == "user" else "user"
        if inserted < 3:
            cost, edits, rest = best(at, behind, inserted + 1)
            options.append((cost + 2, "I" + edits, ((wanted, ""), *rest)))
        if at < len(turns):
            _, role, text = turns[at]
            cost, edits, rest = best(at + 1, state, 0)
            options.append((cost + 3, "D" + edits, rest))
            if faults[at] not in ("blank", "duplicate"):
                extra = faults[at] == "truncated"
                cost, edits, rest = best(at + 1, behind, 0)
                options.append((cost + 2 + extra, "R" + edits, ((wanted, text), *rest)))
                after = behind if role[:1] == wanted[0] else "system" if state == "" and role[:1] == "s" else None
                if after:
                    cost, edits, rest = best(at + 1, after, 0)
                    options.append((cost + extra, "K" + edits, ((role, text), *rest)))
        return min(options, default=(10**9, "", ()))

    return best(0, "", 0)


def repaired_by_hand(rows):
    out = []
    for conv_id, turns in by_conversation(rows).items():
        faults, seen = [], set()
        for _, role, text in turns:
            faults.append("blank" if not text.strip(SPACE) else "duplicate" if (role, text) in seen
                          else "truncated" if text.rstrip(SPACE)[-1] not in ".!?" else "")
            seen.add((role, text))
        numbers = [t for t, _, _ in turns if t is not None]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        cost, audit, result = cheapest(turns, faults)
        out.append((conv_id, gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit,
                    "\n".join(f"{r}:{t}" for r, t in result)))
    return sorted(out)


def test_repairs_are_the_cheapest(spark):
    rows = made_up_turns(1, 300)
    turns = spark.createDataFrame(rows, TURNS).repartition(3)
    audits = conversation_repair.audit_conversations(turns)
    repaired = conversation_repair.repair_conversations(turns, audits)
    hashes = dict(map(tuple, conversation_repair.repaired_digests(repaired).collect()))
    want = repaired_by_hand(rows)
    assert sorted(map(tuple, audits.collect())) == [row[:-1] for row in want]
    assert hashes == {row[0]: hashlib.sha256(row[-1].encode()).hexdigest() for row in want if row[-1]}


def test_repair_of_long_and_empty_input(spark):
    assert conversation_repair.audit_conversations(spark.createDataFrame([], TURNS)).collect() == []
    rows = [(None, i, "user", f"{i}.") for i in range(9_000)]  # one conversation, over several batches
    turns = spark.createDataFrame(rows, TURNS)
    audit, = conversation_repair.audit_conversations(turns).collect()
    assert (audit.conv_id, audit.illegal, audit.cost, audit.audit) == (None, 8_999, 9_000, "KR" * 4_500)


def nodes_by_hand(rows, ids):
    """Every distinct beginning with its members, then the sums over all longer ones."""
    conversations = {i: [] for i in ids} | {i: [t[1:] for t in turns] for i, turns in by_conversation(rows).items()}
    members = defaultdict(list)
    for conv_id in sorted(conversations):
        turns = tuple(conversations[conv_id])
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    out = []
    for path, convs in members.items():
        below = [p for p in members if p[:len(path)] == path]
        ends = ",".join(str(c) for c in convs if len(conversations[c]) == len(path))
        out.append((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs),
                    sum(len(p) == len(path) + 1 for p in below),
                    sum(not any(q[:len(p)] == p and len(q) > len(p) for q in below) for p in below),
                    sum((len(members[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in below if p),
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out)


@pytest.mark.parametrize("most", [3, 4_096])
def test_beginnings_equal_brute_force(spark, monkeypatch, most):
    monkeypatch.setattr(prefix_trie, "BLOCK_CONVERSATIONS", most)
    rng, rows = random.Random(2), []
    for conv_id in range(120):
        for turn in range(rng.randint(0, 5)):
            rows.append((conv_id, rng.choice([turn, turn, None]), rng.choice(["user", "user", None]),
                         rng.choice(["a b", "a b", "é c d  e", None])))
    turns = spark.createDataFrame(rows, TURNS).repartition(3)
    ids = spark.range(130).withColumnRenamed("id", "conv_id")
    got = prefix_trie.prefix_nodes(turns, ids).collect()
    assert sorted(map(tuple, got)) == nodes_by_hand(rows, range(130))


def test_beginnings_of_empty_and_nameless_input(spark):
    nameless = spark.createDataFrame([(None, 1, "user", "a")], TURNS)
    assert prefix_trie.prefix_nodes(nameless).collect() == []
    assert prefix_trie.prefix_nodes(nameless.limit(0)).collect() == []
