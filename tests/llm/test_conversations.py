"""All conversations here are made up for the tests."""

import random
import re
from hashlib import sha256
from itertools import product

import pytest

from vitrina.llm import conversations as c

GOOD = re.compile("(s?(ua)+)?")


def cheapest(turns):
    """All edits of a short conversation tried: the least cost, then the first letters."""
    ways = []
    for role, text, fault in turns:
        own = [(2, "D", "", None)]
        if fault not in ("blank", "duplicate"):
            extra = 5 * (fault == "truncated")
            own += [(extra, "K", role[:1] or "?", f"{role}:{text}")]
            own += [(1 + extra, "R", r[0], f"{r}:{text}") for r in ("user", "assistant")]
        ways.append(own)
    inserts = [[(5, "I", r[0], f"{r}:") for r in new] for n in range(3) for new in product(("user", "assistant"), repeat=n)]
    found = []
    for gaps in product(inserts, repeat=len(turns) + 1):
        if sum(map(len, gaps)) > 3:
            continue
        for chosen in product(*ways):
            edits = [e for gap, own in zip(gaps, [*chosen, None]) for e in (*gap, own) if e]
            if GOOD.fullmatch("".join(e[2] for e in edits)):
                text = "\n".join(e[3] for e in edits if e[3] is not None)
                found.append((sum(e[0] for e in edits), "".join(e[1] for e in edits), sha256(text.encode()).hexdigest()))
    return min(found, default=(0, "", sha256(b"").hexdigest()))


def by_hand(turns):
    """The report of one conversation; ``turns`` in order."""
    seen, marked = set(), []
    for _, role, text in turns:
        role, text = role or " " if role is None else role, " " if text is None else text
        rest = text.strip(" \t\n\r\v\f")
        fault = "blank" if not rest else "duplicate" if (role, text) in seen else "truncated" if rest[-1] not in ".!?" else None
        seen.add((role, text))
        marked.append((role, text, fault))
    numbers = {t for t, _, _ in turns if t is not None}
    pairs = zip([m[0][:1] for m in marked], [m[0][:1] for m in marked[1:]])
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(sum(m[2] == f for m in marked) for f in c.FAULTS),
            sum(a + b not in ("su", "ua", "au") for a, b in pairs), *cheapest(marked))


def order(turn):
    return turn[0] is not None, turn[0] or 0, " " if turn[1] is None else turn[1], " " if turn[2] is None else turn[2]


def test_short_conversations_match_trying_everything(spark):
    rnd = random.Random(3)
    roles, texts = ["user", "assistant", "system", "tool", "admin", "", None], ["Yes.", "No?", "and then", "", " \n", None, "Ja! \t"]
    talks = {i: [(rnd.choice([None, *range(6)]), rnd.choices(roles, [6, 6, 3, 1, 1, 1, 1])[0], rnd.choice(texts)) for _ in range(rnd.randrange(1, 4))]
             for i in range(60)} | {None: [(0, "user", "Hi."), (1, "assistant", "Ho.")]}
    rows = [(i, *turn, "x") for i, talk in talks.items() for turn in talk]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, pos string").repartition(3)
    report = {r[0]: tuple(r[1:]) for r in c.repair_report(c.find_edits(turns)).collect()}
    assert report == {i: by_hand(sorted(talk, key=order)) for i, talk in talks.items()}


@pytest.mark.parametrize("kind", ["mixed", "all blank"])
def test_blocks_don_t_change_the_result(spark, monkeypatch, kind):
    """One long conversation among short ones, in blocks of 16 turns and in one."""
    rnd = random.Random(9)
    text = lambda: "" if kind == "all blank" else rnd.choice(["Well {}.", "Then {}", "", "So {}!"]).format(rnd.randrange(500))
    rows = [(7, i, rnd.choice(["user", "assistant", "assistant", "system"]), text()) for i in range(60 if kind == "all blank" else 300)]
    rows += [(i, t, "user", "Hm.") for i in (1, 5, 9) for t in range(i)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    whole = sorted(map(tuple, c.repair_report(c.find_edits(turns)).collect()))
    monkeypatch.setattr(c, "BLOCK_BITS", 4)
    edits = c.find_edits(turns)
    assert sorted(map(tuple, c.repair_report(edits).collect())) == whole
    good = c.repair_conversations(turns).orderBy("conv_id", "pos", "step").collect()
    for conv_id, *_, digest in whole:
        own = [r for r in good if r.conv_id == conv_id]
        assert GOOD.fullmatch("".join(r.role[0] for r in own))
        assert sha256("\n".join(f"{r.role}:{r.text}" for r in own).encode()).hexdigest() == digest


def test_no_turns(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert c.repair_report(c.find_edits(turns)).collect() == []
    assert c.repair_conversations(turns).collect() == []
