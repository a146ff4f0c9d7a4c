"""Find structural faults in conversations and the cheapest edits that repair them.

A repaired conversation is empty, or has an optional system turn and then pairs
of a user and an assistant turn.  Each turn is kept, given another role or
deleted, and empty turns may be inserted.

A conversation is reduced to a signature, one character for each turn's role
and fault.  Signatures are sorted from their end, so those with a common ending
are neighbours and share its nodes, as in an automaton minimised from the end
(a DAWG).  A node keeps, for each state of the grammar, the cost of the best
edits from there to the end and the first of these edits; the rest of them is
kept by the node behind it.  So every ending is solved once, for all
conversations that share it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.llm.grouping import map_groups
from callscope.llm.staging import staged
from callscope.llm.turns import TURN_ORDER, keyed_turns, turn_columns

#: White space that a text may end with.
SPACES = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
#: More than any repair costs: marks what the grammar does not allow.
NEVER = 1 << 60

#: States of the grammar: nothing yet, behind a system turn, behind a user turn, behind a whole pair.
START, SYSTEM, USER, PAIR = range(4)
FINAL = (START, PAIR)
#: The state behind a turn of a role, by the state before it.
AFTER = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": PAIR}, PAIR: {"u": USER}}
#: The only role that a changed or inserted turn can have in a state, and the state behind it.
WANTED = {START: "user", SYSTEM: "user", USER: "assistant", PAIR: "user"}
BEHIND = [AFTER[state][WANTED[state][0]] for state in range(4)]

#: Initials of neighbouring roles that may follow each other.
NEIGHBOURS = {"su", "ua", "au"}

SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
#: Signatures of turns: the initial of a known role or "o", in upper case when truncated, "x" for one that has to go.
ROLES, OTHER, GONE = {"s", "u", "a"}, "o", "x"

FAULT_TYPES = "gaps long, blank long, duplicate long, truncated long, illegal long"

#: Costs to the end from each state, less the cheapest of them, and the first edit from each state.
Node = tuple[tuple[int, ...], str]


def with_insertions(costs: list[int], edits: list[str]) -> tuple[list[int], list[str]]:
    """Let an inserted turn come first wherever that is cheaper, or as cheap and first in the alphabet."""
    costs, edits = list(costs), list(edits)
    for state in (USER, PAIR, START, SYSTEM):  # user and pair lead to each other, the others to user
        best = min((costs[state], edits[state]), (costs[BEHIND[state]] + INSERT_COST, INSERT))
        costs[state], edits[state] = best
    return costs, edits


def lowered(costs: list[int], edits: list[str]) -> tuple[Node, int]:
    least = min(costs)
    return (tuple(c - least for c in costs), "".join(edits)), least


def last_node() -> tuple[Node, int]:
    """The node behind the last turn."""
    return lowered(*with_insertions([0 if s in FINAL else NEVER for s in range(4)], ["~"] * 4))


@lru_cache(maxsize=100_000)
def node_before(sign: str, behind: tuple[int, ...]) -> tuple[Node, int]:
    """The node before a turn with signature ``sign``, by the costs of the node behind the turn."""
    extra = TRUNCATED_COST if sign.isupper() else 0
    costs, edits = [], []
    for state in range(4):
        options = [(behind[state] + DELETE_COST, DELETE)]
        if sign != GONE:
            options.append((behind[BEHIND[state]] + REROLE_COST + extra, REROLE))
            kept = AFTER[state].get(sign.lower())
            if kept is not None:
                options.append((behind[kept] + extra, KEEP))
        cost, edit = min(options)
        costs.append(cost)
        edits.append(edit)
    return lowered(*with_insertions(costs, edits))


class Endings:
    """The nodes of one signature, from its end; the next one reuses those of the common ending."""

    def __init__(self):
        node, cost = last_node()
        self.signature, self.nodes, self.costs = "", [node], [cost]
        self.solved = None

    def repair(self, signature: str) -> tuple[int, str]:
        """Cost and edits of the cheapest repair of a conversation."""
        if signature == self.signature and self.solved:
            return self.solved
        shared = common_ending(signature, self.signature)
        del self.nodes[shared + 1:], self.costs[shared + 1:]
        for sign in reversed(signature[:len(signature) - shared]):
            node, cost = node_before(sign, self.nodes[-1][0])
            self.nodes.append(node)
            self.costs.append(self.costs[-1] + cost)
        self.signature = signature
        self.solved = self.costs[-1] + self.nodes[-1][0][START], "".join(self.edits())
        return self.solved

    def edits(self) -> Iterator[str]:
        state, place = START, len(self.signature)
        while True:
            edit = self.nodes[place][1][state]
            if edit == "~":
                return
            yield edit
            if edit == KEEP:
                state = AFTER[state][self.signature[-place].lower()]
            elif edit != DELETE:
                state = BEHIND[state]
            place -= edit != INSERT


def common_ending(a: str, b: str) -> int:
    """Length of the longest common ending, found by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        mid = (low + high + 1) // 2
        if a[len(a) - mid:len(a) - low] == b[len(b) - mid:len(b) - low]:
            low = mid
        else:
            high = mid - 1
    return low


def signatures(turns: DataFrame) -> DataFrame:
    """Faults and signature of each conversation; only hashes of the texts are shuffled."""
    text = F.rtrim(F.coalesce("text", F.lit("")), F.lit(SPACES))
    keyed = keyed_turns(turns, (text == "").alias("is_blank"),
                        (~F.right(text, F.lit(1)).isin(".", "!", "?")).alias("is_cut"))
    seen = Window.partitionBy("conv_id", "digest").orderBy("turn")
    marked = keyed.withColumn("copy", F.row_number().over(seen)).withColumn(
        "fault", F.when(F.col("is_blank"), BLANK).when(F.col("copy") > 1, DUPLICATE)
        .when(F.col("is_cut"), TRUNCATED).otherwise(SOUND))
    ordered = marked.repartition("conv_id").sortWithinPartitions("conv_id", *TURN_ORDER, "copy")
    return map_groups(ordered.select("conv_id", "turn", "fault", F.substring("role", 1, 1).alias("initial")),
                      "conv_id", conversation_signature, f"{FAULT_TYPES}, signature string")


def conversation_signature(conv_id: object, turns: Iterator[tuple]) -> Iterator[tuple]:
    """Sum up the turns of a conversation, which come in order."""
    faults, illegal, signs = [0] * 4, 0, bytearray()
    first = last = before = None
    distinct = 0
    for _, turn, fault, initial in turns:
        faults[fault] += 1
        illegal += before is not None and before + initial not in NEIGHBOURS
        before = initial
        if turn is not None:
            first = turn if first is None else first
            distinct += turn != last
            last = turn
        sign = initial if initial in ROLES else OTHER
        signs += (GONE if fault in (BLANK, DUPLICATE) else sign.upper() if fault == TRUNCATED else sign).encode()
    gaps = 0 if first is None else last - first + 1 - distinct
    yield gaps, faults[BLANK], faults[DUPLICATE], faults[TRUNCATED], illegal, signs.decode()


def cheapest_repairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace signatures, sorted from their end, by the cost and the edits of the best repair."""
    endings = Endings()
    for batch in batches:
        costs, edits = zip(*map(endings.repair, batch.column("signature").to_pylist()))
        kept = batch.drop_columns(["signature"])
        yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(costs, pa.int64()), pa.array(edits, pa.string())],
                                         names=[*kept.schema.names, "cost", "audit"])


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Faults and the cheapest repair of every conversation in ``turns`` (``conv_id, turn, role, text``).

    Turns follow ``turn`` (null first), ties by role and text.  The first
    fault of a turn counts: it is ``blank``, a ``duplicate`` of an earlier
    turn's role and text, or ``truncated`` (its last character is no ``.``,
    ``!`` or ``?``).  ``gaps`` counts missing turn numbers, ``illegal`` the
    neighbours whose roles must not follow each other.  ``audit`` lists the
    edits: K keep, R other role, D delete, I insert; of equally cheap ones the
    first in the alphabet.  Null roles and texts are empty; rows without
    conv_id form one conversation; an empty table gives no rows.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()
    found = staged(signatures(turns), "signatures").withColumn("ending", F.reverse("signature"))
    # A frequent ending is dealt over several ranges by conv_id; each solves it once.
    sorted_by_end = found.repartitionByRange("ending", "conv_id").sortWithinPartitions("ending").drop("ending")
    return sorted_by_end.mapInArrow(cheapest_repairs, f"conv_id {id_type}, {FAULT_TYPES}, cost long, audit string")


def repair_conversations(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """Apply the edits of ``audit_conversations``: returns ``conv_id, place, role, text, edit``.

    ``place`` counts the repaired turns of a conversation from 0.  Deleted turns
    are left out and inserted ones have an empty text.  Rows come in order,
    each conversation in one partition, and are never gathered in memory.
    """
    rows = turns.select("conv_id", F.lit(1).alias("is_turn"), "turn",
                        *[c.alias(name) for name, c in turn_columns().items()],
                        F.coalesce("text", F.lit("")).alias("text"))
    ordered = (rows.unionByName(audits.select("conv_id", F.lit(0).alias("is_turn"), "audit"), allowMissingColumns=True)
               .repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", *TURN_ORDER))
    return map_groups(ordered.select("conv_id", "role", "text", "audit"), "conv_id", repaired_turns,
                      "place long, role string, text string, edit string")


def repaired_turns(conv_id: object, rows: Iterator[tuple]) -> Iterator[tuple]:
    """The turns of a conversation after the edits that its first row holds."""
    state, place = START, 0
    for edit in next(rows)[3]:
        role, text = (WANTED[state], "") if edit == INSERT else next(rows)[1:3]
        if edit == DELETE:
            continue
        role = WANTED[state] if edit == REROLE else role
        state = AFTER[state][role[0]]
        yield place, role, text, edit
        place += 1


def repaired_digests(repaired: DataFrame) -> DataFrame:
    """Hash of each repaired conversation, ``role:text`` joined by line breaks.

    Takes the rows of ``repair_conversations`` as they come, in order.
    """
    def digest(conv_id: object, turns: Iterator[tuple]) -> Iterator[tuple]:
        whole = hashlib.sha256()
        for place, (_, role, text) in enumerate(turns):
            whole.update(("\n" * (place > 0) + f"{role}:{text}").encode())
        yield whole.hexdigest(),

    return map_groups(repaired.select("conv_id", "role", "text"), "conv_id", digest, "repaired_sha256 string")
