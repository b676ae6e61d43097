"""Duplicate pharmacies against comparing every pair. All names and addresses are made up for the tests."""

from __future__ import annotations

import random
from itertools import combinations

from rxstar.operators.duplicates import find_duplicate_pharmacies, plain
from tests.frames import table

LETTERS = "abcdeéñ 1.-"


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[j - 1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def groups_by_pairs(pharmacies: list[dict], most: int) -> dict[int, tuple[int, int]]:
    root = {p["id"]: p["id"] for p in pharmacies}
    texts = {p["id"]: (plain(p["city"]), plain(p["state"]), plain(p["name"]) + plain(p["address_line1"])) for p in pharmacies if plain(p["name"]) and plain(p["address_line1"])}
    for a, b in combinations(texts, 2):
        if texts[a][:2] == texts[b][:2] and edits(texts[a][2], texts[b][2]) <= most:
            low, high = sorted((root[a], root[b]))
            root = {k: low if v == high else v for k, v in root.items()}
    sizes = {r: list(root.values()).count(r) for r in root.values()}
    return {k: (r, sizes[r]) for k, r in root.items() if sizes[r] > 1}


def altered(rng: random.Random, text: str) -> str:
    at = rng.randrange(len(text) + 1)
    return rng.choice([text[:at] + rng.choice(LETTERS) + text[at:], text[:at] + text[at + 1 :], text[:at] + rng.choice(LETTERS) + text[at + 1 :], text.upper()])


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(6)
    pharmacies = []
    for k in range(220):
        if pharmacies and rng.random() < 0.6:
            p = dict(rng.choice(pharmacies))
            for _ in range(rng.randint(0, 3)):
                column = rng.choice(["name", "address_line1"])
                p[column] = altered(rng, p[column])
        else:
            p = {"name": "".join(rng.choices(LETTERS, k=rng.randint(1, 14))), "address_line1": "".join(rng.choices(LETTERS, k=rng.randint(1, 14))),
                 "city": rng.choice(["São Paulo", "sao  paulo", "Rio"]), "state": rng.choice(["SP", "sp."])}
        pharmacies.append({**p, "id": k, "is_active": k % 2 == 0})
    for most in (0, 1, 2):
        got = {r.pharmacy_id: (r.group_id, r.group_size) for r in find_duplicate_pharmacies(table(spark, "pharmacies", pharmacies), most).collect()}
        assert got == groups_by_pairs(pharmacies, most)


def test_planted_duplicates_are_found(spark):
    rng = random.Random(2)
    word = lambda size: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=size))
    stores = [{"id": k, "name": f"Farmacia {word(8)}", "address_line1": f"{rng.randint(1, 999)} {word(9)} St", "city": "Lima", "state": "LI"} for k in range(300)]
    copies = [{**p, "id": 1000 + p["id"], "name": altered(rng, p["name"]).upper(), "address_line1": p["address_line1"] + "."} for p in stores[:80]]
    got = {r.pharmacy_id: r.group_id for r in find_duplicate_pharmacies(table(spark, "pharmacies", stores + copies)).collect()}
    assert got == {k: k % 1000 for p in stores[:80] for k in (p["id"], 1000 + p["id"])}, "all planted ones and no other"


def test_no_pharmacies(spark):
    assert find_duplicate_pharmacies(table(spark, "pharmacies", [])).collect() == []
