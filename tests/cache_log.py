"""A synthetic change log for the serving cache, and a reference implementation that replays it sequentially."""

import random
from datetime import datetime


def random_log(seed: int, size: int = 600) -> list[dict]:
    """Generate shuffled changes with duplicates, null scores and blank values. A third target a single hot entry."""
    rng = random.Random(seed)
    changes = [
        {
            "change_id": 10 * i - 500,
            "cache_key": (
                "hot"
                if i % 3 == 0
                else rng.choice(["hot", "hot ", "Hot", "seen:1", ""])
            ),
            "member": "x" if i % 3 == 0 else rng.choice("abcdefgh"),
            "command": rng.choice(
                ["incr"] * 5
                + ["fill"] * 3
                + ["set", "remove", "update", "delete", "SET"]
            ),
            "score": rng.choice([None, 0, -1.25, 0.5, 3]),
            "field_value": rng.choice([None, "", " \t\r\n", " padded ", f"value {i}"]),
            "changed_at": datetime(2020, 9, rng.randint(1, 30)),
        }
        for i in range(size)
    ]
    changes += rng.choices(changes, k=size // 5)
    rng.shuffle(changes)
    return changes


def apply_in_order(change_log: list[dict]) -> tuple[list[tuple], list[tuple]]:
    """Replay the deduplicated log in `change_id` order, and return the sorted scored-set members and record fields."""
    scores, fields = {}, {}
    for _, change in sorted(
        {change["change_id"]: change for change in change_log}.items()
    ):
        entry, score, value = (
            (change["cache_key"], change["member"]),
            change["score"],
            change["field_value"],
        )
        match change["command"]:
            case "set" if score is not None:
                scores[entry] = score
            case "incr" if score is not None:
                scores[entry] = scores.get(entry, 0) + score
            case "remove":
                scores.pop(entry, None)
            case "update" if value and value.strip():
                fields[entry] = value
            case "fill" if value is not None:
                fields.setdefault(entry, value)
            case "delete":
                fields.pop(entry, None)
    return tuple(
        sorted((*entry, value) for entry, value in state.items())
        for state in (scores, fields)
    )
