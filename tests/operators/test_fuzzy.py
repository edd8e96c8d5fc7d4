import random

from tests.brute_force import find_closest_entry
from tests.support import frame, collect_sorted_tuples
from trilane.operators.fuzzy import find_closest_matches

LETTERS = "abé🚢"


def add_typos(rng, word):
    for _ in range(rng.randrange(4)):
        pos = rng.randrange(len(word) + 1)
        word = word[:pos] + rng.choice(["", *LETTERS]) + word[pos + rng.randrange(2) :]
    return word


def test_finds_matches_within_two_edits_at_any_length(spark):
    rng = random.Random(7)
    lengths = [*range(1, 9)] * 8 + [*range(29, 38), 50, 90]
    entries = {"".join(rng.choices(LETTERS, k=length)) for length in lengths}
    entries |= {add_typos(rng, entry) for entry in sorted(entries)}
    texts = sorted(
        {add_typos(rng, entry) for entry in sorted(entries) for _ in range(6)}
    )
    matches_df = find_closest_matches(
        frame(spark, "text STRING", [(text,) for text in texts]),
        frame(spark, "entry STRING", [(entry,) for entry in entries]),
    )
    expected = [(text, *find_closest_entry(text, entries)) for text in texts]
    assert collect_sorted_tuples(matches_df) == [
        row for row in expected if row[1] is not None
    ]
