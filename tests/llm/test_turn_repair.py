import itertools
import re

from shoplane.llm.turn_repair import cheapest_repair, repair, repair_conversations


def cheapest_by_trying_all(turns: str) -> tuple[int, str]:
    """Every sequence of edits up to one insertion around each turn, judged by the pattern of roles."""
    ways = []
    for t in turns:
        extra = t.isupper()
        kept = [] if t == "x" else [(extra, "K", t.lower()), (2 + extra, "R", "u"), (2 + extra, "R", "a")]
        ways += [[(0, "", ""), *((2 * len(i), "I" * len(i), i) for i in ("u", "a", "ua", "au"))], [(3, "D", ""), *kept]]
    ways.append([(0, "", ""), *((2 * len(i), "I" * len(i), i) for i in ("u", "a", "ua", "au"))])
    every = (zip(*way, strict=True) for way in itertools.product(*ways))
    return min((sum(cost), "".join(edits)) for cost, edits, roles in every if re.fullmatch("(s?(ua)+)?", "".join(roles)))


def test_repairs_are_the_cheapest_of_all():
    short = [turns for length in range(3) for turns in map("".join, itertools.product("suaUAxoO", repeat=length))]
    for turns in [*short, "uus", "aUx", "Aau", "soa", "aaU"]:
        found = cheapest_repair(turns)
        assert (found.cost, found.audit) == cheapest_by_trying_all(turns), turns
        assert re.fullmatch("(s?(ua)+)?", found.roles)


#: Made up: conversations with faults of every kind.
TURNS = [
    (1, 0, "user", "Hello?"),
    (1, 1, "assistant", "Yes."),
    (2, 0, "system", "Be kind."),
    (2, 1, "user", "Hi!"),
    (2, 1, "user", "Hi!"),
    (2, 4, "assistant", "cut off"),
    (2, 5, "assistant", " \n"),
    (2, None, None, "Who?"),
    (3, 2, "assistant", None),
    (None, None, "user", "Lost."),
]


def test_faults_edits_and_repaired_turns(spark):
    df = spark.createDataFrame([(*t, "x", 1) for t in TURNS], "conv_id bigint, turn bigint, role string, text string, rows string, repaired int")
    got = {r["conv_id"]: r for r in repair_conversations(df).collect()}
    assert tuple(got[1])[1:] == (0, 0, 0, 0, 0, 0, "KK", [("user", "Hello?"), ("assistant", "Yes.")])
    assert tuple(got[2])[1:8] == (2, 1, 1, 1, 3, 10, "DKKDKD")
    assert [tuple(t) for t in got[2]["repaired"]] == [("system", "Be kind."), ("user", "Hi!"), ("assistant", "cut off")]
    assert tuple(got[3])[1:] == (0, 1, 0, 0, 0, 3, "D", [])
    assert got[None]["audit"] == "KI" and got[None]["repaired"][1] == ("assistant", "")
    assert repair_conversations(df.limit(0)).count() == 0


def test_a_very_long_conversation():
    rows = [(i, "user" if i % 3 else "assistant", f"{i}.") for i in range(5000)]
    *_, cost, audit, repaired = repair(rows)
    assert len(repaired) % 2 == 0 and len(audit) >= len(rows) and cost > 0
