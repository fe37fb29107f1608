"""Conversation repair against trying every repair. All turns are made up for the test."""

import hashlib
import random
import re

from headroom.llm.conversations import Search, repair, repair_conversations, summarise_repairs

ROLES = {"s": "system", "u": "user", "a": "assistant", "x": "x", " ": " "}


def cheapest(turns):
    """Cost, edits and role initials of the best of all repairs, found by trying them."""
    best = None

    def go(k, roles, cost, edits, inserted):
        nonlocal best
        if best and cost > best[0] or not re.fullmatch("s?(ua)*u?", roles):
            return
        if k == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best or (cost, edits, roles), (cost, edits, roles))
        if inserted < 2:
            for r in "ua":
                go(k, roles + r, cost + 2, edits + "I", inserted + 1)
        if k < len(turns):
            role, fault = turns[k]
            extra = fault == "truncated"
            go(k + 1, roles, cost + 3, edits + "D", 0)
            if fault not in ("blank", "duplicate"):
                go(k + 1, roles + role, cost + extra, edits + "K", 0)
                for r in "ua":
                    go(k + 1, roles + r, cost + 2 + extra, edits + "R", 0)

    go(0, "", 0, "", 0)
    return best


def test_repairs_are_the_cheapest_and_first_of_all():
    rng = random.Random(1)
    for _ in range(600):
        turns = [(rng.choice("uuaasx "), rng.choice([None, None, None, "truncated", "blank", "duplicate"])) for _ in range(rng.randint(1, 5))]
        found = list(repair((1, k, ROLES[role], "text", fault) for k, (role, fault) in enumerate(turns)))
        assert (sum(e[3] for e in found), "".join(e[2] for e in found), "".join(e[7][0] for e in found if e[7])) == cheapest(turns)


def test_open_edits_stay_few_however_long_a_conversation_is():
    rng = random.Random(2)
    search, handed_out, most = Search(), 0, 0
    for k in range(20_000):
        search.add((k, rng.choice(["user", "assistant", "system"]), "text", rng.choice([None, None, "truncated", "blank"])))
        handed_out += sum(1 for _ in search.settle())
        most = max(most, max(len(search._letters(edit, "")) for _, edit in search.best.values()))
    assert handed_out > 19_000 and most < 200


def test_faults_edits_and_texts_of_odd_conversations(spark):
    rows = [
        (1, 0, "user", "Hello?"), (1, 2, "assistant", "Yes."), (1, 2, "assistant", "Yes."), (1, 3, "user", " \t"), (1, None, "system", "Be kind."),
        (2, 0, "assistant", "No end"), (2, 5, None, "Who?"), (3, 1, "user", None), (None, 1, "user", "Hi."), (None, 2, "assistant", "Hi."),
    ]
    turns = spark.createDataFrame([(*r, "clash", 1) for r in rows], "conv_id long, turn long, role string, text string, fault string, _id int")
    edits = repair_conversations(turns)
    found = {r["conv_id"]: tuple(r)[1:] for r in summarise_repairs(edits).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found == {
        1: (1, 1, 1, 0, 1, 6, "KKKDD", sha("system:Be kind.\nuser:Hello?\nassistant:Yes.")),
        2: (4, 0, 0, 1, 1, 5, "RR", sha("user:No end\nassistant:Who?")),
        3: (0, 1, 0, 0, 0, 3, "D", sha("")),
        None: (0, 0, 0, 0, 0, 0, "KK", sha("user:Hi.\nassistant:Hi.")),
    }
    assert edits.where("edit = 'D'").count() == 3
    assert summarise_repairs(repair_conversations(turns.limit(0))).count() == 0
