"""Formatting and repair of conversations; every turn here is made up for the tests."""

import heapq
import random
import re

import pytest

from tempora.llm import turn_repair as repair
from tempora.llm.chat_format import format_conversations, format_turns, read_conversations, read_turns

TURNS = "conv_id long, turn long, role string, text string, part string, block string, seen string, symbol int"
PIECES = ["[", "<", "/", "\\", "[INST]", "[/INST]", " ", "s>", "<s>", "</s>", "<<SYS>>", "<</SYS>>", "SYS>>", "a", "\n", "[INST] ", " [/INST]", "<\\s>", "[\\INST]"]


def test_any_text_comes_back():
    chance = random.Random(3)
    for _ in range(5000):
        roles = ["user", "assistant", "system", "", "".join(chance.choices(PIECES, k=2))]
        turns = [(chance.choice(roles), "".join(chance.choices(PIECES, k=chance.randint(0, 7)))) for _ in range(chance.randint(0, 4))]
        assert read_turns(format_turns(turns)) == turns


def test_plain_text_stays_as_it_is():
    turns = [("system", "Be brief."), ("user", "Is 1 < 2?"), ("assistant", "Yes [1].")]
    assert format_turns(turns) == "<<SYS>>system<s>Be brief.<</SYS>>[INST] Is 1 < 2? [/INST]Yes [1].</s>"


@pytest.fixture(scope="module")
def odd_turns(spark):
    """Conversations with null ids, numbers, roles and texts, repeated rows, blanks, and one of 45,000 turns."""
    chance = random.Random(5)
    texts = [None, "", " \n", "So it is.", "Is it?", "Well", "</s>", "x" * 200_000]
    rows = []
    for conv in [None, *range(40)]:
        for _ in range(chance.randint(1, 9)):
            row = (conv, chance.choice([None, 0, 1, 2, 5]), chance.choice(["user", "assistant", "system", "tool", None, ""]), chance.choice(texts))
            rows += [row] * chance.choice([1, 1, 2])
    rows += [(99, i, "user" if i % 3 else "assistant", f"{i % 30_000}." if i % 11 else "same") for i in range(45_000)]
    chance.shuffle(rows)
    return spark.createDataFrame([(*r, "a", "b", "c", 1) for r in rows], TURNS).repartition(5)


def in_order(rows):
    """Each conversation's turns by number, role and text, nulls first."""
    found = {}
    for r in rows:
        found.setdefault(r.conv_id, []).append((r.turn, r.role, r.text))
    return {c: sorted(t, key=lambda r: [(v is not None, v or type(v)()) if v is not None else (False,) for v in r]) for c, t in found.items()}


def joined(blocks):
    """The blocks of each conversation, in order."""
    found = {}
    for b in sorted(blocks, key=lambda b: (b.part, b.block)):
        found.setdefault(b.conv_id, []).append(b)
    assert all(len(some) == 1 for some in found.values() if any(b.whole for b in some))
    return found


def test_formatted_conversations(odd_turns):
    found = joined(read_conversations(format_conversations(odd_turns)).collect())
    assert len(found[99]) > 1
    want = {c: [(role or "", text or "") for _, role, text in turns] for c, turns in in_order(odd_turns.collect()).items()}
    assert {c: [tuple(t) for b in some for t in b.turns] for c, some in found.items()} == want
    assert {c: read_turns("".join(b.formatted for b in some)) for c, some in found.items()} == want
    learned = {c: [t for b in some for t in b.learned] for c, some in found.items()}
    assert learned == {c: [text for role, text in turns if role == "assistant"] for c, turns in want.items()}


def cheapest_by_search(turns):
    """The cheapest edits of (role, text, fault) turns, first in the alphabet, by trying all in order of cost."""
    sound, begun = re.compile("(s?(ua)+)?"), re.compile("(s?(ua)*u?)?")
    ahead, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, i, roles, repaired = heapq.heappop(ahead)
        if (i, roles[-1:]) in done:
            continue
        done.add((i, roles[-1:]))
        if i == len(turns) and sound.fullmatch(roles):
            return cost, edits, list(repaired)
        steps = [("I", 2, i, r, "") for r in ("user", "assistant")]
        if i < len(turns):
            role, text, fault = turns[i]
            heapq.heappush(ahead, (cost + 3, edits + "D", i + 1, roles, repaired))
            if fault not in ("blank", "duplicate"):
                steps += [("K", fault == "truncated", i + 1, role, text)] if role else []
                steps += [("R", 2 + (fault == "truncated"), i + 1, r, text) for r in ("user", "assistant")]
        for letter, more, then, role, text in steps:
            if begun.fullmatch(roles + role[0]):
                heapq.heappush(ahead, (cost + more, edits + letter, then, roles + role[0], (*repaired, (role, text))))


def with_faults(turns):
    seen, found = set(), []
    for _, role, text in turns:
        role, text = role or "", text or ""
        said = text.strip(" \t\n\v\f\r")
        fault = "blank" if not said else "duplicate" if (role, text) in seen else None if said[-1] in ".!?" else "truncated"
        found.append((role, text, fault))
        seen.add((role, text))
    return found


def test_repaired_conversations(odd_turns):
    found = joined(repair.repair_conversations(odd_turns).collect())
    source = in_order(odd_turns.collect())
    assert found.keys() == source.keys() and len(found[99]) > 1
    for conv, turns in source.items():
        faulty, blocks = with_faults(turns), found[conv]
        numbers = [t for t, _, _ in turns if t is not None]
        total = {c: sum(b[c] for b in blocks) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")}
        assert total["gaps"] == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        assert [total[f] for f in ("blank", "duplicate", "truncated")] == [sum(t[2] == f for t in faulty) for f in ("blank", "duplicate", "truncated")]
        assert total["illegal"] == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(faulty, faulty[1:], strict=False))
        if conv != 99:
            edits, repaired = "".join(b.edits for b in blocks), [tuple(t) for b in blocks for t in b.repaired]
            assert (total["cost"], edits, repaired) == cheapest_by_search(faulty)
    # The long conversation, which the search above is too slow for, must be sound and as its parts cost together.
    roles = "".join(t.role[0] for b in found[99] for t in b.repaired)
    symbols = "".join(repair.SYMBOLS[(r[:1] if r[:1] in ("s", "u", "a") else "x"), {None: 0, "blank": 1, "duplicate": 2, "truncated": 3}[f]] for r, _, f in with_faults(source[99]))
    cost, ((_, edits),) = repair.cheapest_edits([symbols])
    assert re.fullmatch("(s?(ua)+)?", roles)
    assert (sum(b.cost for b in found[99]), "".join(b.edits for b in found[99])) == (cost, edits)


def test_long_runs_cost_the_same_turn_by_turn():
    chance = random.Random(9)
    for _ in range(300):
        symbols = "".join(chance.choice("ABCDEFGHIJKLMNOP") * chance.choice([1, 2, 9, 40]) for _ in range(chance.randint(0, 5)))
        cost, repaired = repair.cheapest_edits([symbols]) if symbols else (0, [(0, "")])
        assert cost == sum(repair.edit_cost(edits, symbols) for _, edits in repaired)


def test_no_turns(spark):
    none = spark.createDataFrame([], TURNS)
    assert repair.repair_conversations(none).collect() == [] == format_conversations(none).collect()
