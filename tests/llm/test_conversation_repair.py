"""Conversation repair against a search over all edit strings. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from functools import lru_cache

from capsight.llm.conversation_repair import BLANK, DUPLICATE, FINE, TRUNCATED, conversation_audits, conversation_repairs, repair, repaired_turns


def plain_repair(codes):
    """Least (cost, edits) of all edit strings whose roles match the pattern."""

    @lru_cache(None)
    def best(i, roles, inserted):
        if not re.fullmatch("s?(ua)*u?", roles):
            return 10**6, ""
        options = []
        if i == len(codes) and re.fullmatch("(s?(ua)+)?", roles):
            options.append((0, ""))
        if inserted < 3:
            options += [(c + 2, "I" + e) for r in "ua" for c, e in [best(i, roles + r, inserted + 1)]]
        if i < len(codes):
            fault, role = divmod(codes[i], 4)
            cost, edits = best(i + 1, roles, 0)
            options.append((cost + 3, "D" + edits))
            if fault in (FINE, TRUNCATED):
                cut = fault == TRUNCATED
                options += [(c + 2 + cut, "R" + e) for r in "ua" for c, e in [best(i + 1, roles + r, 0)]]
                cost, edits = best(i + 1, roles + "?sua"[role], 0)
                options.append((cost + cut, "K" + edits))
        return min(options, default=(10**6, ""))

    return best(0, "", 0)


def test_cheapest_and_least_edits():
    rng = random.Random(6)
    for n in range(6):
        for _ in range(40):
            codes = bytes(4 * rng.choice([FINE, FINE, FINE, BLANK, DUPLICATE, TRUNCATED]) + rng.choice([0, 1, 2, 2, 3, 3]) for _ in range(n))
            assert repair(codes) == plain_repair(codes), codes


def test_long_conversation():
    cost, edits = repair(bytes([1] + [2, 3] * 100_000 + [2, 2]))
    assert (cost, edits) == (2, "K" * 200_002 + "R")


def test_report_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "user", "Are you there?"), (1, 5, "assistant", "Yes"), (1, 5, "assistant", "Yes"),
        (2, 0, "assistant", " \n"), (2, None, None, None),
        (3, None, "tool", "Done."), (3, 7, "user", "Why? \t"), (3, 7, "user", None),
        (None, 1, "user", "No id."), (None, 2, "assistant", "None."),
    ]
    turns = spark.createDataFrame([(*r, 9) for r in rows], "conv_id long, turn long, role string, text string, code int")
    got = {r.conv_id: tuple(r)[1:] for r in conversation_repairs(turns, spark.createDataFrame([(2,), (8,), (8,)], "conv_id long")).collect()}

    def sha(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert got[1] == (2, 0, 1, 1, 2, 6, "KKIKKD", sha("system:Be kind.", "user:Hi!", "assistant:", "user:Are you there?", "assistant:Yes"))
    assert got[2] == (0, 2, 0, 0, 1, 6, "DD", sha(""))
    assert got[3] == (0, 1, 0, 0, 2, 7, "RDR", sha("user:Done.", "assistant:Why? \t"))
    assert got[None] == (0, 0, 0, 0, 0, 0, "KK", sha("user:No id.", "assistant:None."))
    assert got[8] == (0, 0, 0, 0, 0, 0, "", sha("")) and len(got) == 5
    audits = conversation_audits(turns)
    whole = repaired_turns(turns, audits).where("conv_id = 1").orderBy("position").collect()
    assert [r.role for r in whole] == ["system", "user", "assistant", "user", "assistant"]
    assert conversation_repairs(turns.limit(0)).count() == 0


def test_sample_conversations_end_well_formed(spark, sf001):
    turns = spark.read.parquet(f"{sf001}/conversations.parquet")
    repaired = repaired_turns(turns, conversation_audits(turns)).collect()
    roles = {}
    for r in sorted(repaired, key=lambda r: (r.conv_id, r.position)):
        roles[r.conv_id] = roles.get(r.conv_id, "") + r.role[0]
    assert roles and all(re.fullmatch("s?(ua)+", r) for r in roles.values())
