"""The repair of one conversation, written out plainly for the tests to compare the operator with."""

import hashlib
import heapq
import re
from itertools import pairwise

VALID_ROLE_SEQUENCE = re.compile("(s?(ua)+)?")


def sort_and_flag_messages(rows):
    """The turn, role, text and first fault of each message."""
    filled = [(turn, role or "", text or "") for turn, role, text in rows]
    messages, seen = [], set()
    for turn, role, text in sorted(
        filled, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:])
    ):
        last = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        faults = {
            "blank": not last,
            "duplicate": (role, text) in seen,
            "truncated": last not in ".!?",
        }
        messages.append(
            (
                turn,
                role,
                text,
                next((name for name, applies in faults.items() if applies), None),
            )
        )
        seen.add((role, text))
    return messages


def brute_force_repair(messages, rerole=3, delete=4, insert=3, truncated=3):
    """The cost, the audit and the repaired messages, by trying scripts of edits in the order of cost and audit."""
    scripts, tried = [(0, "", 0, ())], set()
    while True:
        cost, audit, used, left = heapq.heappop(scripts)
        initials = "".join(role[:1] or "?" for role, _ in left)
        if not any(
            VALID_ROLE_SEQUENCE.fullmatch(initials + ending)
            for ending in ("", "a", "ua")
        ):
            continue
        if used == len(messages) and VALID_ROLE_SEQUENCE.fullmatch(initials):
            return cost, audit, list(left)
        # What can still follow depends only on the last role.
        if (used, initials[-1:]) in tried:
            continue
        tried.add((used, initials[-1:]))

        edits = [("I", insert, [(role, "")]) for role in ("user", "assistant")]
        for _, own_role, text, fault in messages[used : used + 1]:
            edits.append(("D", delete, []))
            if fault in (None, "truncated"):
                extra = truncated if fault else 0
                edits += [
                    ("R", rerole + extra, [(role, text)])
                    for role in ("user", "assistant")
                ]
                edits.append(("K", extra, [(own_role, text)]))
        for letter, price, added in edits:
            heapq.heappush(
                scripts,
                (cost + price, audit + letter, used + (letter != "I"), (*left, *added)),
            )


def report(rows):
    """The columns of the report after ``conv_id``, for a conversation's rows of turn, role and text."""
    messages = sort_and_flag_messages(rows)
    turns = {turn for turn, *_ in messages} - {None}
    faults = [fault for *_, fault in messages]
    cost, audit, repaired = brute_force_repair(messages)
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(
            (one[1][:1], other[1][:1]) not in map(tuple, ("su", "ua", "au"))
            for one, other in pairwise(messages)
        ),
        cost,
        audit,
        hashlib.sha256(
            "\n".join(f"{role}:{text}" for role, text in repaired).encode()
        ).hexdigest(),
    )
