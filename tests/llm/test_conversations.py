"""Repairs of made-up conversations against a plain search over whole edit strings."""

import hashlib
import random
import re

import fleetlake.llm.conversations as conversations
from fleetlake.llm.conversations import EditStrings, repair_reports, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string"


def expected(rows):
    """Faults and cheapest repair of one conversation, with every edit string spelled out."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    counts, seen = dict.fromkeys(("blank", "duplicate", "truncated"), 0), set()
    best = {"": (0, "", ())}

    def offer(table, roles, cost, edits, kept):
        if re.fullmatch("(s?(ua)*u?)?", roles):
            place = roles[-1:]
            if place not in table or (cost, edits) < table[place][:2]:
                table[place] = cost, edits, kept

    def inserts(table):
        for _ in range(4):
            for place, (cost, edits, kept) in list(table.items()):
                for role in ("user", "assistant"):
                    offer(table, place + role[0] if place != "a" else "ua" + role[0], cost + 5, edits + "I", (*kept, f"{role}:"))

    inserts(best)
    for _, role, text in rows:
        last = re.findall(r"[^\x20\x09-\x0D]", text)[-1:]
        fault = "blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last[0] not in ".!?" else None
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        after = {}
        for place, (cost, edits, kept) in best.items():
            before = "ua" if place == "a" else place
            if place not in after or (cost + 2, edits + "D") < after[place][:2]:
                after[place] = cost + 2, edits + "D", kept
            if fault in ("blank", "duplicate"):
                continue
            more = 5 * (fault == "truncated")
            if role:
                offer(after, before + role[0], cost + more, edits + "K", (*kept, f"{role}:{text}"))
            for new in ("user", "assistant"):
                offer(after, before + new[0], cost + 1 + more, edits + "R", (*kept, f"{new}:{text}"))
        inserts(after)
        best = after
    cost, edits, kept = min(best[place] for place in ("", "a") if place in best)
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return gaps, *counts.values(), illegal, cost, edits, hashlib.sha256("\n".join(kept).encode()).hexdigest()


def made_up(rng, turns):
    # Invented turns: few texts, so that some repeat, and roles out of order.
    text = lambda: rng.choice(["", " \n", "Yes.", "No", "Why?", f"Item {rng.randrange(99)}.", "É…", None])
    role = lambda: rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None, ""])
    return [(rng.choice([None, i, i + rng.randrange(3)]), role(), text()) for i in range(turns)]


def check(spark, groups):
    rows = [(conv, *row) for conv, group in groups.items() for row in group]
    random.Random(1).shuffle(rows)
    frame = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA + ", seen string")
    got = {r.conv_id: tuple(r)[1:] for r in repair_reports(frame).collect()}
    assert got == {conv: expected(group) for conv, group in groups.items()}
    return frame


def test_equals_plain_search(spark):
    rng = random.Random(4)
    groups = {i: made_up(rng, rng.randint(1, 12)) for i in range(300)} | {None: made_up(rng, 9)}
    frame = check(spark, groups)
    assert repair_reports(frame.where("false")).count() == 0


def test_long_conversations_settle_in_parts(spark, monkeypatch):
    groups = {i: made_up(random.Random(i), 900) for i in range(3)}
    whole = check(spark, groups)
    settled = []
    monkeypatch.setattr(conversations, "MOST_NODES", 60)
    for conv, group in groups.items():
        order = sorted(((t, r or "", x or "") for t, r, x in group), key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
        one, seen, audit = conversations.Conversation(conv), set(), ""
        for turn, role, text in order:
            one.add(turn, role, text, (role, text) in seen)
            seen.add((role, text))
            edits = "".join(edit for edit, _, _ in one.repair.settled())
            settled.append(len(edits))
            audit += edits
        cost, _, rest = one.repair.end()
        assert (cost, audit + "".join(edit for edit, _, _ in rest)) == expected(group)[5:7]
    assert sum(map(bool, settled)) > 5
    turns = repaired_turns(whole).orderBy("conv_id", "place").collect()
    for conv in groups:
        text = "\n".join(f"{r.role}:{r.text}" for r in turns if r.conv_id == conv)
        assert hashlib.sha256(text.encode()).hexdigest() == expected(groups[conv])[-1]


def test_edit_strings_are_ordered_when_all_hashes_collide(monkeypatch):
    rng = random.Random(8)
    for prime in (conversations.PRIME, 1):
        monkeypatch.setattr(conversations, "PRIME", prime)
        edits, texts = EditStrings(), [""]
        for _ in range(400):
            node, letter = rng.randrange(max(0, len(texts) - 6), len(texts)), rng.choice("DK")
            edits.longer(node, letter)
            texts.append(texts[node] + letter)
        for _ in range(2000):
            a, b = rng.randrange(401), rng.randrange(401)
            assert edits.less(a, b) == (texts[a] < texts[b])
            assert edits.text(edits.shared([a, b])) == texts[edits.shared([a, b])]
