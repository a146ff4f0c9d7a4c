"""The trie of conversation beginnings, for training that computes shared turns once.

Conversations are dealt into blocks by id.  A block indexes its turns vertically:
for each position and turn, a bitmap of the conversations that have this turn
there.  Depth first, the bitmap of a beginning is intersected with those of the
next turns, which gives its continuations; its bits count its conversations and
list those that end there.

The same beginning occurs in many blocks, under the same hash.  Sums over all
that follows a beginning are taken within the blocks, where each beginning
counts in one block only, that of its smallest conversation.  Then the blocks'
sums are added up.  So no step depends on the depth of the trie, and a beginning
that most conversations share gives one row for each block.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.llm.grouping import map_groups
from callscope.llm.staging import staged
from callscope.llm.turns import TURN_ORDER, keyed_turns

#: A block takes conversations until it has so many turns or conversations.
BLOCK_TURNS = 50_000
BLOCK_CONVERSATIONS = 4_096
#: A word, the unit of saved work.
WORD = "[^\\x20\\x09-\\x0D]+"

#: A conversation of a block: its id and, for each turn, its hash and number of words.
Conversation = tuple[int, list[tuple[bytes, int]]]


def blocks(conversations: Iterable[Conversation]) -> Iterator[list[Conversation]]:
    """Cut a sequence of conversations into blocks; a very long one ends its block."""
    block, turns = [], 0
    for conversation in conversations:
        block.append(conversation)
        turns += len(conversation[1])
        if turns >= BLOCK_TURNS or len(block) >= BLOCK_CONVERSATIONS:
            yield block
            block, turns = [], 0
    if block:
        yield block


def set_bits(bits: int) -> Iterator[int]:
    """Positions of the set bits, from the lowest."""
    while bits:
        low = bits & -bits
        yield low.bit_length() - 1
        bits ^= low


def block_nodes(block: list[Conversation]) -> Iterator[tuple]:
    """Every beginning in a block, parents before children.

    Yields its number, depth, hash, conversations, how many of them end there,
    the smallest id, words of the last turn, and the ids of those that end.
    """
    index: dict[tuple[int, bytes], int] = defaultdict(int)
    ends: dict[int, int] = defaultdict(int)
    for i, (_, turns) in enumerate(block):
        ends[len(turns)] |= 1 << i
        for depth, (turn, _) in enumerate(turns):
            index[depth, turn] |= 1 << i
    waiting = [((1 << len(block)) - 1, 0, b"", 0)]
    number = 0
    while waiting:
        members, depth, path, words = waiting.pop()
        ending = members & ends.get(depth, 0)
        first = (members & -members).bit_length() - 1
        yield (number, depth, path, members.bit_count(), ending.bit_count(), block[first][0], words,
               ",".join(str(block[i][0]) for i in set_bits(ending)))
        number += 1
        going_on, depth_below = members & ~ending, depth + 1
        while going_on:
            turn, n_words = block[(going_on & -going_on).bit_length() - 1][1][depth]
            child = going_on & index[depth, turn]
            waiting.append((child, depth_below, hashlib.blake2b(path + turn, digest_size=16).digest(), n_words))
            going_on ^= child


def nodes_by_block(turns: DataFrame) -> DataFrame:
    """The beginnings in each block of conversations, from rows sorted by ``conv_id`` and turn."""
    def conversations(rows: Iterator[tuple]) -> Iterator[Conversation]:
        for conv_id, group in groupby(rows, itemgetter(1)):
            yield conv_id, [(turn, words) for _, _, turn, words in group if turn is not None]

    def nodes(_: object, rows: Iterator[tuple]) -> Iterator[tuple]:
        for block in blocks(conversations(rows)):
            for node in block_nodes(block):
                yield block[0][0], *node

    return map_groups(turns.select(F.lit(0).alias("part"), "conv_id", "digest", "words"), "part", nodes,
                      "block long, number long, depth long, path binary, members long, ending long, first long, "
                      "words long, ends string").drop("part")


def subtree_sums(block: object, nodes: Iterator[tuple]) -> Iterator[tuple]:
    """Add up what follows each beginning of a block; a node's own part counts where its smallest member is."""
    path: list[list] = []  # from the root: path, conv_id, depth, parent, n_convs, ends, then the three sums

    def leave() -> tuple:
        node = path.pop()
        if path:
            for i in (7, 8):
                path[-1][i] += node[i]
        return tuple(node)

    for _, _, depth, key, first, words, ends, conv_id, n_convs, n_ends in nodes:
        while len(path) > depth:
            yield leave()
        owned = first == conv_id
        if path:
            path[-1][6] += owned
        path.append([key, conv_id, depth, path[-1][1] if path else None, n_convs, ends, 0,
                     int(owned and n_convs == n_ends), (n_convs - 1) * words * owned])
    while path:
        yield leave()


def whole_nodes(key: object, parts: Iterator[tuple]) -> Iterator[tuple]:
    """Add up the parts of a beginning, which come in the order of their blocks."""
    sums, ends, some = [0, 0, 0], hashlib.sha256(), False
    for _, _, conv_id, depth, parent, n_convs, ids, *part in parts:
        sums = [a + b for a, b in zip(sums, part)]
        if ids:
            ends.update(("," * some + ids).encode())
            some = True
    yield conv_id, depth, parent, n_convs, *sums, ends.hexdigest()


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns`` (``conv_id, turn, role, text``).

    A beginning is named by ``conv_id``, the smallest conversation that has it,
    and ``depth``, its number of turns; the root has none.  Further columns:
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (beginnings
    below it, or itself, that nothing continues), ``saved_tokens`` (words that
    need not be computed again, in it and below) and ``ends_sha256`` (hash of
    the ids that end there, ascending, joined by commas).

    ``conversations`` may name further ones in ``conv_id``; those without turns
    end at the root.  Turns follow ``turn`` (null first), ties by role and text;
    null roles and texts are empty.  Rows without a conv_id belong to no
    conversation and are left out.  An empty table gives no rows.  A task holds
    less than 1 KB for each turn of a block, whatever the texts.
    """
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD))
    rows = keyed_turns(turns, words.alias("words"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    rows = staged(rows.where("conv_id is not null"), "turns")
    in_order = rows.repartitionByRange("conv_id").sortWithinPartitions("conv_id", *TURN_ORDER)
    same = Window.partitionBy("path")
    nodes = nodes_by_block(in_order).select(
        "block", "number", "depth", "path", "first", "words", "ends", F.min("first").over(same).alias("conv_id"),
        F.sum("members").over(same).alias("n_convs"), F.sum("ending").over(same).alias("n_ends"))
    parts = map_groups(nodes.repartition("block").sortWithinPartitions("block", "number"), "block", subtree_sums,
                       "path binary, conv_id long, depth long, parent_conv_id long, n_convs long, ends string, "
                       "n_children long, n_leaves long, saved_tokens long")
    return map_groups(parts.select("path", "block", "conv_id", "depth", "parent_conv_id", "n_convs", "ends", "n_children",
                                   "n_leaves", "saved_tokens")
                      .repartition("path").sortWithinPartitions("path", "block"), "path", whole_nodes,
                      "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
                      "saved_tokens long, ends_sha256 string").drop("path")
