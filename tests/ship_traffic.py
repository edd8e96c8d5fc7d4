"""Synthetic ship messages with key conflicts, and the expected result of applying them in order."""

import random

from tests.support import at, make_ship_message, make_position_report

COMPARED_COLUMNS = ("mmsi", "reported_at", "sog", "destination", "created_at")
STORED_POSITIONS = [
    make_position_report(mmsi, -60, destination="OLD") for mmsi in range(0, 40, 2)
]


def generate_messages(seed, n_messages=300):
    """Return random messages, some duplicated, and the expected rows of ``COMPARED_COLUMNS``."""
    rng = random.Random(seed)
    rows_by_key = {
        (row["mmsi"], row["reported_at"]): dict(row) for row in STORED_POSITIONS
    }
    messages = []
    for message_id in range(n_messages):
        mmsi = rng.randrange(40)
        reported_at = at(rng.choice([-60, 0, -86400]))
        destination = rng.choice(["KIEL", " Bremen ", "\tunknown", " ", ""])
        static = rng.choice([None, None, None, {}, {"CallSign": None}])
        position = rng.choice(
            [{"Sog": float(message_id)}] * 3 + [{"Sog": None}, {}, None]
        )
        meta = {"Destination": destination, "time_utc": reported_at.isoformat()}
        messages += [
            make_ship_message(message_id, mmsi, position, static, **meta)
        ] * rng.choice([1, 1, 2])

        if static and destination in ("KIEL", " Bremen "):
            for row in rows_by_key.values():
                row["destination"] = (
                    destination if row["mmsi"] == mmsi else row["destination"]
                )
        elif position:
            new_row = {
                "mmsi": mmsi,
                "reported_at": reported_at,
                "created_at": at(message_id),
            }
            row = rows_by_key.setdefault((mmsi, reported_at), new_row)
            row |= {"sog": position["Sog"], "destination": destination or "UNKNOWN"}
    return messages, [
        tuple(rows_by_key[key][name] for name in COMPARED_COLUMNS)
        for key in sorted(rows_by_key)
    ]
