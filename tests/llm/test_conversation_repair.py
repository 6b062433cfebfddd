import hashlib
import random
import re
from functools import cache

from cadastra.llm.conversation_repair import cheapest_edits, repair_conversations, repair_report

SOUND = re.compile(r"(s?(ua)+)?")


def brute_force(marks, most):
    """Cheapest (cost, letters) over every way to edit with at most ``most`` insertions, checked against the rule itself."""
    @cache
    def ways(row, inserted):
        out = {("", "", 0)} if 2 * row == len(marks) else set()
        if inserted < most:
            out |= {("I" + e, r + s, c + 3) for e, s, c in ways(row, inserted + 1) for r in "ua"}
        if 2 * row < len(marks):
            speaker, fault = marks[2 * row:2 * row + 2]
            for e, s, c in ways(row + 1, inserted):
                out.add(("D" + e, s, c + 4))
                if fault not in "bd":
                    extra = 3 * (fault == "t")
                    out.add(("K" + e, speaker + s, c + extra))
                    out |= {("R" + e, r + s, c + 3 + extra) for r in "ua"}
        return out

    return min((c, e) for e, s, c in ways(0, 0) if SOUND.fullmatch(s))


def test_edits_equal_brute_force():
    random.seed(3)
    for size in [0, 1, 2, 3] * 25 + [4] * 10:
        marks = "".join(random.choice("suuaa ") + random.choice("---tbd") for _ in range(size))
        assert cheapest_edits(marks) == brute_force(marks, 3), marks


def test_long_conversation():
    cost, edits = cheapest_edits("s-" + "u-a-" * 50_000 + "u-")
    assert cost == 3 and edits == "K" * 100_002 + "I"


# conversations made up for the test
TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi!"),
    (2, 0, "user", "Hello."), (2, 3, "user", "Still there?"), (2, 4, "assistant", "Yes"),
    (3, None, None, "Who speaks?"), (3, 1, "assistant", "Me."), (3, 1, "assistant", "Me."), (3, 2, "user", " \n"),
    (4, None, "user", None),
    (None, 5, "user", "No id."), (None, 6, "assistant", "Same."),
]


def repaired(lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


EXPECTED = {
    1: (0, 0, 0, 0, 0, 0, "KKK", repaired(["system:Be kind.", "user:Hello.", "assistant:Hi!"])),
    # "Still there?" needs an answer before it; giving it to the assistant would leave "Yes" over
    2: (2, 0, 0, 1, 1, 6, "KIKK", repaired(["user:Hello.", "assistant:", "user:Still there?", "assistant:Yes"])),
    3: (0, 1, 1, 0, 2, 11, "RKDD", repaired(["user:Who speaks?", "assistant:Me."])),
    4: (0, 1, 0, 0, 0, 4, "D", repaired([])),
    None: (0, 0, 0, 0, 0, 0, "KK", repaired(["user:No id.", "assistant:Same."])),
}


def table(spark, rows=TURNS):
    return spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn long, role string, text string, mark string").repartition(5)


def test_report(spark):
    assert {r.conv_id: tuple(r)[1:] for r in repair_report(table(spark)).collect()} == EXPECTED


def test_repaired_turns_match_their_report(spark):
    lines = {}
    for r in repair_conversations(table(spark)).orderBy("conv_id", "step").collect():
        lines.setdefault(r.conv_id, [])
        if r.edit != "D":
            lines[r.conv_id].append(f"{r.role}:{r.text}")
    assert {k: repaired(v) for k, v in lines.items()} == {k: v[-1] for k, v in EXPECTED.items()}


def test_one_very_long_conversation(spark):
    rows = spark.range(60_000).selectExpr("7L AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role",
                                          "concat('Turn ', id, '.') AS text")
    report = repair_report(rows).first()
    assert report.cost == 0 and report.audit == "K" * 60_000
    assert report.repaired_sha256 == repaired(f"{'assistant' if i % 2 else 'user'}:Turn {i}." for i in range(60_000))


def test_empty_table(spark):
    assert repair_report(table(spark).limit(0)).count() == 0 == repair_conversations(table(spark).limit(0)).count()
