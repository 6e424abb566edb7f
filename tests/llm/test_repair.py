"""Conversation repair against all possible edits."""

import hashlib
import itertools
import random
import re

import pytest

from tallyflow.llm.repair import repair_conversations, repair_report, repaired_turns
from tallyflow.session import fresh_dir

SCHEMA = "conv_id long, turn long, role string, text string, fault string, segment string"
WELL_FORMED = re.compile("(s?(ua)+)?")


def _faults(rows):
    seen, faults = set(), []
    for _, role, text in rows:
        shown = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not shown else "duplicate" if (role, text) in seen
                      else None if shown[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def _all_edits(rows):
    """The cheapest well-formed result of every way to edit a few rows."""
    inserts = ["", *"ua", *map("".join, itertools.product("ua", repeat=2))]
    options = []
    for (_, role, text), fault in zip(rows, _faults(rows)):
        here = [("D", "", "", 3)]
        if fault not in ("blank", "duplicate"):
            late = fault == "truncated"
            here += [("K", role[:1] or "?", f"{role}:{text}", late)]
            here += [("R", new[0], f"{new}:{text}", 2 + late) for new in ("user", "assistant")]
        options.append(here)
    names = {"u": "user:", "a": "assistant:"}
    best = None
    for ways in itertools.product(*options):
        for added in itertools.product(inserts, repeat=len(rows) + 1):
            cost = sum(w[3] for w in ways) + 2 * sum(map(len, added))
            if best and cost > best[0]:
                continue
            roles = "".join(a + w[1] for a, w in zip(added, ways)) + added[-1]
            if WELL_FORMED.fullmatch(roles):
                audit = "".join("I" * len(a) + w[0] for a, w in zip(added, ways)) + "I" * len(added[-1])
                lines = [line for a, w in zip(added, ways)
                         for line in [*(names[x] for x in a), *([w[2]] if w[0] != "D" else [])]]
                lines += [names[x] for x in added[-1]]
                found = (cost, audit, "\n".join(lines))
                best = min(best or found, found)
    return best


def _stepwise(rows):
    """The same for many rows: for each role read last, the least cost and edits."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    reached = {"": (0, "")}

    def insert(reached):
        for _ in range(3):
            for last, (cost, audit) in list(reached.items()):
                for new in follows[last].replace("s", ""):
                    reached[new] = min(reached.get(new, (10 ** 9, "")), (cost + 2, audit + "I"))

    for (_, role, _), fault in zip(rows, _faults(rows)):
        insert(reached)
        ahead = {}
        for last, (cost, audit) in reached.items():
            ways = [(last, 3, "D")]
            if fault not in ("blank", "duplicate"):
                late = fault == "truncated"
                ways += [(new, 2 + late, "R") for new in follows[last].replace("s", "")]
                ways += [(role[:1], late, "K")] if role[:1] and role[:1] in follows[last] else []
            for new, more, edit in ways:
                ahead[new] = min(ahead.get(new, (10 ** 9, "")), (cost + more, audit + edit))
        reached = ahead
    insert(reached)
    return min(v for k, v in reached.items() if k in ("", "a"))


def _conversations(seed, count, longest):
    rng = random.Random(seed)
    texts = ["ja.", "no", "why?", "", " \n", "ok!", "tell me.", "so"]  # made-up turns
    return {c: sorted(((rng.choice([None, *range(9)]), rng.choice(["user", "assistant", "system", "", "tool"]),
                        rng.choice(texts)) for _ in range(rng.randint(1, longest))),
                      key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
            for c in range(count)}


def _report(spark, conversations, **how):
    rows = [(c, *row, "x", "x") for c, rows in conversations.items() for row in rows]
    random.Random(1).shuffle(rows)
    edited = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3),
                                  fresh_dir(spark, "repair"), **how)
    return edited, {r.conv_id: r for r in repair_report(edited).collect()}


def test_short_conversations_match_all_edits(spark):
    conversations = _conversations(3, 24, 3)
    _, report = _report(spark, conversations)
    for c, rows in conversations.items():
        cost, audit, lines = _all_edits(rows)
        got = report[c]
        assert (got.cost, got.audit) == (cost, audit), rows
        assert got.repaired_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        faults = _faults(rows)
        assert [got.blank, got.duplicate, got.truncated] == [faults.count(f) for f in
                                                             ("blank", "duplicate", "truncated")]
        roles = [r[1][:1] for r in rows]
        assert got.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        turns = {r[0] for r in rows} - {None}
        assert got.gaps == (max(turns) - min(turns) + 1 - len(turns) if turns else 0)


@pytest.mark.parametrize("segment_rows", [1, 3, 4096])
def test_long_conversations_are_repaired_in_segments(spark, segment_rows):
    conversations = _conversations(segment_rows, 12, 60)
    edited, report = _report(spark, conversations, segment_rows=segment_rows)
    for c, rows in conversations.items():
        assert (report[c].cost, report[c].audit) == _stepwise(rows)
    repaired = {}
    for r in repaired_turns(edited).orderBy("conv_id", "segment", "place", "number").collect():
        repaired.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    for c in conversations:
        lines = repaired.get(c, [])
        assert WELL_FORMED.fullmatch("".join(line[0] for line in lines))
        assert report[c].repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_empty_and_nulls(spark):
    assert _report(spark, {})[1] == {}
    rows = [(None, None, None, None, None, None), (None, 1, None, "hi.", None, None)]
    edited = repair_conversations(spark.createDataFrame(rows, SCHEMA), fresh_dir(spark, "repair"))
    [row] = repair_report(edited).collect()
    assert (row.conv_id, row.blank, row.audit, row.cost) == (None, 1, "DD", 6)
