"""Conversation repair against a search through all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import re

from chainlens.llm import conversation_repair

SCHEMA = "conv_id string, turn int, role string, text string, place int"


def plain_repair(roles: str, faults: str) -> tuple[int, str]:
    """The cheapest and then least letters, by trying edits in order of cost."""
    queue = [(0, "", 0, "")]
    while True:
        cost, letters, row, said = heapq.heappop(queue)
        if row == len(roles) and re.fullmatch("(s?(ua)+)?", said):
            return cost, letters
        if len(said) > len(roles) + 3 or not re.fullmatch("s?(ua)*u?", said):
            continue
        queue += [(cost + 5, letters + "I", row, said + who) for who in "ua"]
        if row < len(roles):
            queue.append((cost + 2, letters + "D", row + 1, said))
            if faults[row] not in "bd":
                extra = 5 if faults[row] == "t" else 0
                queue.append((cost + extra, letters + "K", row + 1, said + roles[row]))
                queue += [(cost + extra + 1, letters + "R", row + 1, said + who) for who in "ua"]
        heapq.heapify(queue)


def test_cheapest_edits_equal_a_search_through_all_edits():
    for length in range(5):
        for roles in itertools.product("sua?", repeat=length):
            for faults in {"-" * length, "t" + "-" * (length - 1), "-" * (length - 1) + "b"} if length else {""}:
                roles = "".join(roles)
                assert conversation_repair.cheapest_edits(roles, faults) == plain_repair(roles, faults)


def test_long_runs_cost_as_much_as_turn_by_turn():
    for roles in ("u" * 37 + "a" * 22, "s" + "ua" * 9 + "uuu" + "a" * 17):
        faults = "t" * 5 + "-" * (len(roles) - 5)
        costs = conversation_repair.ENDINGS
        for turn in reversed(list(zip(roles, faults))):
            costs = conversation_repair.before(conversation_repair.power(turn, 0), costs)
        cost, letters = conversation_repair.cheapest_edits(roles, faults)
        assert cost == costs[0]
        assert len(letters.replace("I", "")) == len(roles)


def test_conversations_with_odd_turns(spark):
    rows = [("sound", 1, "user", "Why?", 9), ("sound", 2, "assistant", "So.", 9),
            ("gap", 1, "system", "Be kind.", 0), ("gap", 4, "user", "Why?", 0), ("gap", 5, "assistant", "So.\n", 0),
            ("copy", 1, "user", "Why?", 0), ("copy", 1, "user", "Why?", 0), ("copy", 2, "assistant", "So.", 0),
            ("cut", 1, "user", "Why", 0), ("blank", 1, "user", " \t", 0), ("nulls", None, None, None, None),
            (None, 3, "user", "A.", 0), (None, None, "assistant", "B.", 0)]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    audits = conversation_repair.audit(turns)
    found = {r.conv_id: tuple(r)[1:] for r in audits.collect()}
    assert found == {"sound": (0, 0, 0, 0, 0, 0, "KK"), "gap": (2, 0, 0, 0, 0, 0, "KKK"),
                     "copy": (0, 0, 1, 0, 1, 2, "KDK"), "cut": (0, 0, 0, 1, 0, 2, "D"),
                     "blank": (0, 1, 0, 0, 0, 2, "D"), "nulls": (0, 1, 0, 0, 0, 2, "D"),
                     None: (0, 0, 0, 0, 0, 2, "RR")}
    repaired = conversation_repair.repair(turns, audits)
    said = {}
    for r in repaired.orderBy("conv_id", "place").collect():
        said.setdefault(r.conv_id, []).append((r.place, r.role, r.text))
    assert said == {"sound": [(1, "user", "Why?"), (2, "assistant", "So.")],
                    "gap": [(1, "system", "Be kind."), (2, "user", "Why?"), (3, "assistant", "So.\n")],
                    "copy": [(1, "user", "Why?"), (2, "assistant", "So.")],
                    None: [(1, "user", "B."), (2, "assistant", "A.")]}
    digests = {r.conv_id: r.sha256 for r in conversation_repair.digests(repaired).collect()}
    assert digests == {k: hashlib.sha256("\n".join(f"{r}:{t}" for _, r, t in v).encode()).hexdigest()
                       for k, v in said.items()}


def test_one_conversation_over_all_partitions(spark):
    rows = [("long", i, ("user", "assistant")[i % 2], f"Turn {i}.", 0) for i in range(3_000) if i != 1_500]
    found = conversation_repair.audit(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert [tuple(r)[1:7] for r in found] == [(1, 0, 0, 0, 1, 2)]
    assert found[0].audit.count("D") == 1


def test_no_turns(spark):
    turns = spark.createDataFrame([], SCHEMA)
    audits = conversation_repair.audit(turns)
    assert audits.count() == conversation_repair.repair(turns, audits).count() == 0
