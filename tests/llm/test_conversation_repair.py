"""Conversation repair against an exhaustive search of edits. All conversations are made up for the tests."""
import hashlib
import itertools
import random
import re

from pyspark.sql import functions as F

from wardwatch.llm import conversation_repair as repair

SPACES = " \t\n\x0b\x0c\r"


def faults(turns):
    """The first fault of each (role, text), in order."""
    seen, out = set(), []
    for role, text in turns:
        end = text.rstrip(SPACES)[-1:]
        out.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest(turns):
    """Try every edit of every turn with up to two insertions in each gap: (cost, audit, repaired turns)."""
    best = None
    choices = [["D"] if fault in ("blank", "duplicate") else ["D", "K", "user", "assistant"] for fault in faults(turns)]
    gaps = [[], ["user"], ["assistant"], ["user", "assistant"], ["assistant", "user"]]
    for edits in itertools.product(*choices):
        for added in itertools.product(gaps, repeat=len(turns) + 1):
            cost, audit, out = 5 * len(added[0]), "I" * len(added[0]), [(r, "") for r in added[0]]
            for edit, (role, text), fault, more in zip(edits, turns, faults(turns), added[1:]):
                cost += {"D": 2, "K": 0}.get(edit, 1) + 5 * (edit != "D" and fault == "truncated") + 5 * len(more)
                audit += (edit if edit in "DK" else "R") + "I" * len(more)
                out += [] if edit == "D" else [(role if edit == "K" else edit, text)]
                out += [(r, "") for r in more]
            if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in out)) and (best is None or (cost, audit) < best[:2]):
                best = cost, audit, out
    return best


def digest(turns):
    return hashlib.sha256("\n".join(f"{r}:{t}" for r, t in turns).encode()).hexdigest()


def run(spark, rows):
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, audit string, kind int")
    found = repair.find_repairs(turns)
    fixed = {}
    for r in sorted(repair.apply_repairs(turns, found).collect(), key=lambda r: r.position):
        fixed.setdefault(r.conv_id, []).append((r.role, r.text))
    hashes = {r.conv_id: r.sha256 for r in repair.digests(repair.apply_repairs(turns, found)).collect()}
    assert hashes == {c: digest(t) for c, t in fixed.items()}
    return {r.conv_id: r for r in found.collect()}, fixed


def test_small_conversations_equal_an_exhaustive_search(spark):
    draw = random.Random(5)
    roles, texts = ["system", "user", "assistant", "tool", ""], ["Yes.", "No!", "cut off", " \n", "", "Well?  "]
    talks = {i: [(draw.choice(roles), draw.choice(texts)) for _ in range(draw.randint(1, 3))] for i in range(60)}
    rows = [(i, 2 * n, *turn, "clash", 7) for i, talk in talks.items() for n, turn in enumerate(talk)]
    draw.shuffle(rows)
    found, fixed = run(spark, rows)
    for i, talk in talks.items():
        cost, audit, out = cheapest(talk)
        assert (found[i].cost, found[i].audit, fixed.get(i, [])) == (cost, audit, out), talk
        assert [found[i][f] for f in repair.FAULTS] == [faults(talk).count(f) for f in repair.FAULTS]
        assert found[i].gaps == len(talk) - 1
        initials = [r[:1] for r, _ in talk]
        assert found[i].illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def test_missing_values_and_repeated_numbers(spark):
    rows = [(1, None, None, None, None, 0), (1, 0, "user", "Hello.", None, 0), (1, 0, "user", "Hello.", None, 0),
            (1, 5, "assistant", "Hi.", None, 0), (None, None, "user", "Anyone?", None, 0), (2, None, "assistant", None, None, 0)]
    found, fixed = run(spark, rows)
    assert (found[1].audit, found[1].gaps, found[1].blank, found[1].duplicate) == ("DKDK", 4, 1, 1)
    assert fixed[1] == [("user", "Hello."), ("assistant", "Hi.")]
    assert (found[None].audit, found[None].gaps, found[2].audit, found[2].gaps) == ("D", 0, "D", 0)
    assert repair.find_repairs(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0


def test_a_long_conversation_is_parsed_in_pieces(spark):
    turns = spark.range(30000).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"),
                                      F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
                                      F.concat(F.lit("Turn "), F.col("id").cast("string"), F.lit(".")).alias("text"))
    found = repair.find_repairs(turns.where("turn not in (7, 20000)")).first()
    # Without turn 7, two user turns meet; without turn 20000, two assistant turns do.
    assert (found.gaps, found.illegal, found.cost, len(found.audit)) == (2, 2, 4, 29998)
    assert found.audit.count("D") == 2
