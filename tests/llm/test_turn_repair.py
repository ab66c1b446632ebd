"""Conversation repair against every possible sequence of edits. All turns are made up."""

import hashlib
import re
from itertools import product

import pytest

from tidemark.llm import turn_repair as tr

WANTED = re.compile("(s?(ua)+)?")
INSERTS = ["", "u", "a", "ua", "au"]


def best_by_trying(turns):
    """(cost, audit, roles) of the best of all sequences with up to two insertions at a place."""
    choices = []
    for initial, fault in turns:
        own = [(4, "D", "")]
        if fault not in ("blank", "duplicate"):
            more = 3 * (fault == "truncated")
            own += [(more, "K", initial), (3 + more, "R", "u"), (3 + more, "R", "a")]
        choices += [[(3 * len(i), "I" * len(i), i) for i in INSERTS], own]
    choices.append([(3 * len(i), "I" * len(i), i) for i in INSERTS])
    found = []
    for way in product(*choices):
        roles = "".join(r for _, _, r in way)
        if WANTED.fullmatch(roles):
            found.append((sum(c for c, _, _ in way), "".join(e for _, e, _ in way), roles))
    return min(found)


@pytest.mark.parametrize("n", [0, 1, 2, 3])
def test_edits_are_the_best_of_all(n):
    kinds = [(i, f) for i in "suax" for f in (None, "truncated")] + [("u", "blank")]
    for turns in list(product(kinds, repeat=n))[:: 1 if n < 3 else 23]:
        cost, audit, roles = best_by_trying(turns)
        assert tr.cheapest_edits(turns) == (cost, audit)
        assert "".join(r[0] for r, _ in tr.apply_edits(audit, [(i, "") for i, _ in turns])) == roles


def test_long_conversations_do_not_depend_on_blocks(monkeypatch):
    turns = [("suaua x"[i * i % 7], [None, None, "truncated", "blank", None][i * i * i % 5]) for i in range(150)]
    short = tr.cheapest_edits(turns)
    monkeypatch.setattr(tr, "BLOCK", 200)
    monkeypatch.setattr(tr, "WIDTH", 602)
    monkeypatch.setattr(tr, "END", tr.BASE**602)
    monkeypatch.setattr(tr, "NEVER", tr.END << 60)
    assert tr.cheapest_edits(turns) == short


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_report(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "Where to"), (2, 3, "user", "Where?"), (2, 4, "assistant", "Here.\n"), (2, 4, "assistant", "Here.\n"),
        (3, None, None, None), (3, None, "user", "  "),
        (None, 7, "assistant", "Alone."),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    asked = spark.createDataFrame([(i,) for i in (1, 2, 3, 9, None, 1)], "conv_id long")
    got = {r["conv_id"]: tuple(r)[1:] for r in tr.repair_report(turns, asked).collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be kind.\nuser:Hi!\nassistant:Hello.")),
        2: (2, 0, 1, 1, 2, 8, "DKKD", sha("user:Where?\nassistant:Here.\n")),
        3: (0, 2, 0, 0, 1, 8, "DD", sha("")),
        9: (0, 0, 0, 0, 0, 0, "", sha("")),
        None: (0, 0, 0, 0, 0, 3, "IK", sha("user:\nassistant:Alone.")),
    }
    kept = tr.repair_turns(turns).filter("conv_id = 1").orderBy("turn").collect()
    assert [tuple(r) for r in kept] == [(1, i, role, text) for i, (_, _, role, text) in enumerate(rows[:3])]
    assert tr.repair_turns(turns.limit(0)).count() == tr.repair_report(turns.limit(0), asked.limit(0)).count() == 0
