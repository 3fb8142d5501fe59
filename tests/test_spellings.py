"""Check fuzzy matching against a brute-force pairwise comparison. The misspelled names are synthetic."""

import random
from collections import Counter

import pytest

from lineworks.functions.states import MAINTENANCE
from lineworks.operators import typos
from lineworks.plans.spellings import (
    cluster_machine_names,
    orphan_name_suggestions,
    repair_spellings,
)
from lineworks.schema import FACT, MACHINES, PRODUCTS, TARGETS
from tests.comparison import assert_same_rows
from tests.samples import create_table_df, record


def edit_distance(left: str, right: str) -> int:
    """Return the Levenshtein distance if it is at most 2, otherwise some value greater than 2."""
    if abs(len(left) - len(right)) > 2:
        return 3
    previous_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        current_row = [i]
        for j, right_char in enumerate(right):
            current_row.append(
                min(
                    previous_row[j] + (left_char != right_char),
                    previous_row[j + 1] + 1,
                    current_row[-1] + 1,
                )
            )
        if min(previous_row := current_row) > 2:
            return 3
    return previous_row[-1]


def generate_misspelled_names(seed: int, count: int) -> list[str]:
    """Generate names, from empty to very long, by applying up to two random edits to fixed base names."""
    alphabet = "abAB é🔧\t"
    base_rng = random.Random(0)
    rng = random.Random(seed)
    lengths = [1, 3, 8, 30, 63, 64, 65, 66, 150]
    base_names = ["".join(base_rng.choices(alphabet, k=length)) for length in lengths]
    names = []
    for name in rng.choices(base_names, k=count):
        for _ in range(rng.randrange(3)):
            position = rng.choice(
                [
                    0,
                    len(name),
                    rng.randrange(len(name) + 1),
                    rng.randrange(len(name) + 1),
                ]
            )
            name = (
                name[:position]
                + rng.choice(["", rng.choice(alphabet)])
                + name[position + rng.randrange(2) :]
            )
        names.append(name)
    return names


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize(
    "partners",
    [0, typos.PARTNERS_PER_SQUARED_LENGTH, 1000],
    ids=["remnants", "both", "thirds"],
)
def test_suggestions_match_brute_force_search(spark, monkeypatch, seed, partners):
    monkeypatch.setattr(typos, "PARTNERS_PER_SQUARED_LENGTH", partners)
    fact_names = {
        "machine": generate_misspelled_names(seed, 300),
        "product": generate_misspelled_names(seed + 10, 300),
    }
    dimension_names = {
        "machine": generate_misspelled_names(seed + 20, 40),
        "product": generate_misspelled_names(seed + 30, 15),
    }
    expected = []
    for kind, names in fact_names.items():
        known_names = {name.strip(" ") for name in dimension_names[kind]}
        for orphan, count in Counter(
            name.strip(" ") for name in names if name.strip(" ") not in known_names
        ).items():
            distance, closest = min(
                (edit_distance(orphan.lower(), name.lower()), name)
                for name in known_names
            )
            expected.append(
                (
                    kind,
                    orphan,
                    count,
                    *((closest, distance) if distance <= 2 else (None, None)),
                )
            )
    assert {row[-1] for row in expected} == {0, 1, 2, None}

    fact_rows = [
        record(machine, product=product)
        for machine, product in [*zip(*fact_names.values()), (None, None)]
    ]
    suggestions_df = orphan_name_suggestions(
        create_table_df(spark, FACT, fact_rows),
        create_table_df(spark, MACHINES, zip([*dimension_names["machine"], None])),
        create_table_df(spark, PRODUCTS, zip([*dimension_names["product"], None])),
    )
    assert_same_rows(suggestions_df, expected)


@pytest.mark.parametrize("seed", [1, 2])
def test_clusters_are_connected_components_at_edit_distance_one(spark, seed):
    chain = ["z" * length for length in range(4, 40)]
    fact_names = generate_misspelled_names(seed, 200) + chain
    dimension_names = generate_misspelled_names(seed + 10, 30)
    target_names = generate_misspelled_names(seed + 20, 30)
    record_counts = Counter(name.strip(" ").lower() for name in fact_names)
    unvisited, expected = {
        name.strip(" ").lower() for name in fact_names + dimension_names + target_names
    } - {""}, []
    while unvisited:
        cluster = [unvisited.pop()]
        for member in cluster:
            neighbors = {
                other for other in unvisited if edit_distance(member, other) == 1
            }
            cluster += neighbors
            unvisited -= neighbors
        canonical = min(cluster, key=lambda name: (-record_counts[name], name))
        expected += [
            (name, record_counts[name], canonical, len(cluster)) for name in cluster
        ]

    clusters_df = cluster_machine_names(
        create_table_df(spark, FACT, map(record, [*fact_names, None, "  "])),
        create_table_df(spark, MACHINES, zip(dimension_names)),
        create_table_df(spark, TARGETS, zip(target_names)),
    )
    assert_same_rows(clusters_df, expected)


def test_repair_spellings_replaces_only_close_matches_and_preserves_all_rows(spark):
    cases = [
        (record(" Oven ", product="Wafer"), record(), 0),
        (
            record("OVEN", product="Wafr", state="pm (maintenence) "),
            record(state=MAINTENANCE),
            3,
        ),
        *[(record("Oven\t"), record(), 1)] * 2,
        (
            record("Ovum", product="Scone", state="10"),
            record("Ovum", product="Scone", state="10"),
            0,
        ),
        ((None,) * 8, (None,) * 8, 0),
    ]
    dimension_dfs = create_table_df(
        spark, MACHINES, [("Oven ",), ("Oven",)]
    ), create_table_df(spark, PRODUCTS, [("Wafer",)])
    repaired_df = repair_spellings(
        create_table_df(spark, FACT, [input_row for input_row, _, _ in cases]),
        *dimension_dfs,
    )
    assert_same_rows(
        repaired_df, [(*expected, repair_count) for _, expected, repair_count in cases]
    )


@pytest.mark.parametrize("partners", [0, 1000], ids=["remnants", "thirds"])
def test_repair_spellings_prefers_most_frequent_casing_and_skips_ambiguous_matches(
    spark, monkeypatch, partners
):
    monkeypatch.setattr(typos, "PARTNERS_PER_SQUARED_LENGTH", partners)
    input_pairs = [("Oven 1", "Maple Minis")] * 2 + [
        ("Oven 3", "MAPLE MINIS"),
        ("Ovn 2", "Maple inis"),
    ]
    repaired_df = repair_spellings(
        create_table_df(
            spark,
            FACT,
            [record(machine, product=product) for machine, product in input_pairs],
        ),
        create_table_df(spark, MACHINES, zip(["Oven 1", "Oven 2"])),
        create_table_df(spark, PRODUCTS, zip(["MAPLE MINIS", "Maple Minis"])),
    )
    assert_same_rows(
        repaired_df.select("machine", "product"),
        [*input_pairs[:3], ("Oven 2", "Maple Minis")],
    )
