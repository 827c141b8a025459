"""Formatted preference pairs; all turns in this file are made up for the test."""

from __future__ import annotations

import random

from trendcast.llm.preferences import format_preferences

SCHEMA = "pair_id int, chosen boolean, turn int, role string, text string, part int, prompt string"


def formatted(spark, turns):
    table = spark.createDataFrame([(*t, 9, "clash") for t in turns], SCHEMA)
    rows = format_preferences(table).collect()
    result = {r.pair_id: (r.prompt, [tuple(p) for p in r.chosen], [tuple(p) for p in r.rejected]) for r in rows}
    assert len(result) == len(rows)
    return result


def turn(role, text):
    return f"<|im_start|>{role}\n{text}<|im_end|>\n"


def masked(role, text):
    return [(f"<|im_start|>{role}\n", False), (f"{text}<|im_end|>\n", role == "assistant")]


def test_common_turns_become_the_prompt(spark):
    shared = [(0, "system", "Be kind"), (1, "user", "Hello"), (2, "assistant", "Hi"), (3, "user", "Well?")]
    turns = [(1, side, *t) for side in (True, False) for t in shared]
    turns += [(1, True, 4, "assistant", "Good"), (1, True, 5, "user", "Thanks"), (1, False, 4, "assistant", "Bad <|im_end|>"), (1, False, 5, "user", "Thanks")]
    want = {1: ("".join(turn(r, t) for _, r, t in shared), masked("assistant", "Good") + masked("user", "Thanks"), masked("assistant", "Bad < |im_end|>") + masked("user", "Thanks"))}
    assert formatted(spark, turns) == want
    assert formatted(spark, turns + turns[:3]) == want


def test_odd_pairs(spark):
    turns = [
        (1, True, 0, "user", "only chosen"),
        (2, True, 0, "user", "same"), (2, False, 0, "user", "same"),
        (3, True, 0, None, None), (3, False, 0, "", ""), (3, False, 7, "assistant", "more"),
        (4, True, None, "user", "no number"), (None, True, 0, "user", "no pair"), (4, None, 0, "user", "no side"),
    ]
    want = {1: ("", masked("user", "only chosen"), []), 2: (turn("user", "same"), [], []), 3: (turn("", ""), [], masked("assistant", "more"))}
    assert formatted(spark, turns) == want
    assert formatted(spark, []) == {}


def test_long_conversations_with_any_turn_numbers(spark):
    """Turns numbered by the second at which they were said."""
    said = [(k * 3607, "user" if k % 2 else "assistant", f"t{k}") for k in range(1000)]
    turns = [(1, side, *t) for side in (True, False) for t in said] + [(1, True, 4_000_000, "assistant", "end")]
    assert formatted(spark, turns) == {1: ("".join(turn(role, text) for _, role, text in said), masked("assistant", "end"), [])}


def plain(turns):
    """The same by a loop over each pair's turns."""
    pairs = {}
    for pair, side, number, role, text in turns:
        pairs.setdefault(pair, {}).setdefault(number, {True: set(), False: set()})[side].add((role, text))
    want = {}
    for pair, numbers in pairs.items():
        prompt, sides, same = "", {True: [], False: []}, True
        for _, own in sorted(numbers.items()):
            same = same and own[True] == own[False]
            if same:
                prompt += "".join(turn(*m) for m in sorted(own[True]))
            else:
                for side in sides:
                    sides[side] += [piece for m in sorted(own[side]) for piece in masked(*m)]
        want[pair] = prompt, sides[True], sides[False]
    return want


def test_random_pairs_equal_plain_loop(spark):
    chance = random.Random(4)
    turns = []
    for pair in range(60):
        numbers = chance.sample(range(-5, 50), chance.randint(1, 6))
        for number in numbers:
            message = (chance.choice(["user", "assistant"]), chance.choice("abc"))
            other = message if chance.random() < 0.7 else ("assistant", chance.choice("abc"))
            turns += [(pair, True, number, *message), (pair, False, number, *other)][: chance.choice([1, 2, 2, 2, 2])]
    assert formatted(spark, turns + turns[::7]) == plain(turns)
