"""Synthetic low-cardinality tables with frequent ties, duplicates and boundary values."""

import json
import random

from tests.support import (
    GERMANY,
    at,
    flight,
    make_ship_message,
    make_api_response,
    square,
)

DESTINATION_VARIANTS = [
    "KIEL",
    " kiel ",
    "Kiel\t",
    "KIL",
    "ÅRHUS",
    "århus",
    "\t",
    " ",
    "",
    "Unknown",
    None,
]
ROADS = ["A1", "A1 ", "a1", "A2", "B9"]
WARNING_IDS = ["w1", "w1 ", " w1", "w2", "w3", "W3", "ü", ""]


def generate_edge_case_tables(seed):
    """Generate rows for every landing table, keyed by table name."""
    rng = random.Random(seed)
    tables = (
        _generate_air_tables(rng)
        | _generate_road_tables(rng)
        | _generate_ship_tables(rng)
    )
    responses = _generate_road_responses(rng) + _generate_weather_responses(rng)
    rng.shuffle(responses)
    return tables | {
        "api_responses": [(i, *response[1:]) for i, response in enumerate(responses)]
    }


def _make_random_picker(rng):
    return lambda *values: rng.choice(values)


def _make_sparse_object(rng, **fields):
    """Build a dict from ``fields``, randomly omitting some and setting others to null."""
    included_names = (name for name in fields if rng.random() > 0.07)
    return {
        name: fields[name] if rng.random() > 0.07 else None for name in included_names
    }


def _maybe_corrupt(rng, text):
    """Return the JSON text, occasionally truncated or replaced with an empty or null payload."""
    return rng.choice(
        [text] * 20 + [text[:-1], text[: len(text) // 2], "{}", "[]", "null", ""]
    )


def _generate_air_tables(rng):
    pick = _make_random_picker(rng)
    aircraft = ["a", "a", "a", "A", "b", "c", "d", "", None]
    times = [
        0,
        10,
        10.000001,
        599.999999,
        600,
        2400,
        4200.000001,
        43199.5,
        43200,
        43210,
        43800,
    ]
    states = [
        {
            "state_id": 3 * i - 50,
            "fetched_at": at(i // 40 * 5400 + pick(0, 0, 0.5)),
            "icao24": pick(*aircraft),
            "callsign": pick(
                "DAL1", "DAL1", "DAL2", "dal", "CHX", "DA", " DAL", "Ü🚁Xy", "", None
            ),
            "origin_country": pick("Norland", "Norland", "", None),
            "observed_at": pick(*map(at, times), None),
            "longitude": pick(
                11.0, 11.0, 11.0, 11.0625, 7.0, 9.5, 12.5, 0.0, -0.01, 181.0, None
            ),
            "latitude": pick(51.0, 51.0, 51.0, 49.5, 50.0, 54.5, 55.5, 0.0, None),
            "altitude": pick(0.0, -50.0, 999.0, 1000.0, None),
            "onground": pick(False, False, True, None),
            "groundspeed": pick(0.0, 300.0, None),
            "vertical_rate": pick(0.0, -900.0, None),
            "squawk": pick("7700", "7500", "7700 ", "0042", None),
        }
        for i in range(400)
    ]
    airports = ["AAAA", "AAAA", "BBBB", "aaaa", "CCCC", " ", "", None]
    offsets = [-10800, -1, 0, 10, 600, 5400, 43199, 43200, None]
    flights = [
        flight(
            pick(*aircraft),
            pick(*offsets),
            pick(*offsets),
            pick(*airports),
            pick(*airports),
        )
        for _ in range(200)
    ]
    codes = ["DAL", "dal", "DA", "CHX", "", None]
    texts = ["x", "y", "", None]
    airlines = [
        (pick(*texts), pick(*texts), pick(*codes), None, pick(*texts), "Y")
        for _ in range(20)
    ]
    borders = [
        GERMANY,
        ("Enclave", [[square(9, 49, 10, 50)]]),
        ("Over", [[square(-1, -1, 12, 52)]]),
    ]
    return {
        "air_states": states,
        "flight_history": flights + flights[:20],
        "airlines": airlines,
        "country_borders": borders,
    }


def _generate_road_tables(rng):
    pick = _make_random_picker(rng)
    run_times = [-172800.000001, -172800, -1800, -1200, -601, -600, 0]
    warnings = [
        (
            warning_id,
            pick(1, 1, 2, 5),
            pick("Jam", " "),
            pick("one\\ntwo", "one\ntwo", ""),
            pick("Warnung", "Baustelle", "warnung"),
            pick(50.0, 50.0, 50.004, 50.008),
            pick(8.0, 8.0, 8.01),
        )
        for warning_id in rng.sample(WARNING_IDS, 6)
    ]
    return {
        "highways": [(1, "A1"), (2, "A1 "), (4, "A7")],
        "road_runs": list(
            zip(rng.sample(range(8), len(run_times)), map(at, run_times))
        ),
        "road_warnings": warnings,
        "road_sightings": sorted(
            {(pick(*WARNING_IDS), rng.randrange(10)) for _ in range(40)}
        ),
    }


def _generate_response(rng, service, request_key, body):
    payload = rng.choice([_maybe_corrupt(rng, json.dumps(body))] * 20 + [None])
    run_time = rng.choice([0, 600, 1200])
    status = rng.choice([200] * 9 + [503])
    return make_api_response(0, service, request_key, payload, run_time, status)


def _generate_road_responses(rng):
    pick = _make_random_picker(rng)

    def generate_event():
        return _make_sparse_object(
            rng,
            identifier=pick(*WARNING_IDS, "new"),
            title=pick("Jam", "Jam", ""),
            description=pick(["one", "two"], ["one", "two"], [], [""], ["one", None]),
            coordinate=_make_sparse_object(
                rng, lat=pick(50, 50.0, "50.0"), long=pick(8.0, "8", "8e0", "8,0")
            ),
            isBlocked=pick("true", "True", "false"),
            delayTimeValue=pick("5", "0", "", "1000000"),
        )

    responses = []
    for _ in range(60):
        service, payload_key = pick(
            *[("warning",) * 2, ("roadworks",) * 2] * 5, ("warning", "roadworks")
        )
        events = [
            pick(generate_event(), generate_event(), generate_event(), None)
            for _ in range(rng.randrange(4))
        ]
        responses.append(
            _generate_response(rng, service, pick(*ROADS, None), {payload_key: events})
        )
    road_lists = ({"roads": rng.choices([*ROADS, "A3", None], k=4)} for _ in range(8))
    return responses + [
        _generate_response(rng, "roads", None, body) for body in road_lists
    ]


def _generate_current_weather(rng):
    readings = _make_sparse_object(
        rng, temperature_2m=rng.choice([5.0, -0.5, 7]), wind_speed_10m=3.5
    )
    return _make_sparse_object(rng, current=rng.choice([readings, readings, {}]))


def _generate_weather_responses(rng):
    pick = _make_random_picker(rng)
    responses = []
    for _ in range(12):
        places = [
            _make_sparse_object(
                rng, name="Port", latitude=pick(54, 54.5), longitude=10.0
            )
        ] * pick(0, 1, 2)
        responses.append(
            _generate_response(
                rng, "geocode", pick("KIEL", "kiel", "Kiel", "KIL"), {"results": places}
            )
        )
        coordinates = pick("54,10", "54.0,10.0", "54.5,10", "x", None)
        responses.append(
            _generate_response(
                rng, "weather", coordinates, _generate_current_weather(rng)
            )
        )
    return responses


def _generate_ship_tables(rng):
    pick = _make_random_picker(rng)
    times = [0, 60, 60.000001, 1800, 3600, 7200, 10800.000001, 43199, 43200]
    positions = [
        {
            "mmsi": mmsi,
            "ship_name": pick("Anna", " ", "", None),
            "latitude": pick(54.0, 54.0, 54.0, 54.004, 54.01, 90.0, 91.0, None),
            "longitude": pick(8.0, 8.0, 8.0, 7.999, -180.0, 181.0, None),
            "sog": pick(0.0, 0.0, 0.45, 0.5, 12.25, 102.3, None),
            "cog": pick(0.35, 360.0, None),
            "navigational_status": pick(0, 5, 15, -1, None),
            "destination": pick(*DESTINATION_VARIANTS),
            "reported_at": at(time),
            "created_at": at(-5),
        }
        for mmsi in range(-1, 19)
        for time in rng.sample(times, 7)
    ]

    messages = []
    for message_id in range(-5, 200):
        sent_at = at(pick(*times)).isoformat()
        meta = _make_sparse_object(
            rng,
            ShipName="Berta",
            time_utc=pick(sent_at, sent_at, "", "n/a"),
            timestamp=sent_at,
        )
        meta |= pick({}, {}, {"Destination": pick(*DESTINATION_VARIANTS)})
        position = _make_sparse_object(
            rng, Latitude=pick(54, 91.0), Longitude=8.5, NavigationalStatus=0
        )
        static_data = _make_sparse_object(
            rng,
            Destination=pick(*DESTINATION_VARIANTS),
            destination=pick(*DESTINATION_VARIANTS),
        )
        sections = pick(position, position, {}, {"Other": 1}, None), pick(
            static_data, {}, None
        )
        *ingestion_fields, payload = make_ship_message(
            message_id,
            pick(0, 1, 1, "2", 77, None),
            *sections,
            message_id * 360,
            **meta
        )
        messages += [(*ingestion_fields, _maybe_corrupt(rng, payload))] * pick(
            0, 1, 1, 2
        )

    weather = [
        (
            destination,
            pick(54.5, None),
            10.0,
            _maybe_corrupt(rng, json.dumps(_generate_current_weather(rng))),
            "sky",
            at(pick(0, 1)),
        )
        for destination in rng.sample(DESTINATION_VARIANTS[:-1], 7)
    ]
    return {
        "ship_positions": positions,
        "ship_messages": messages,
        "destination_weather": weather,
    }
